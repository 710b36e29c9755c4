import brute


def test_scan_glob_without_match_is_an_error(spark, small_dir):
    import pytest

    from stowage.plans.feed import landing
    from stowage.sources import delimited

    L = landing(spark, small_dir)
    with pytest.raises(FileNotFoundError):
        delimited.scan_glob(L.text_lines, L.landed_files, "/nowhere/*.txt")
