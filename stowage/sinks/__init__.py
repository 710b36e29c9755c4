"""Writers: appends, staged replaces, partitioned and dynamic-overwrite writes, upserts."""
