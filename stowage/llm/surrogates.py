"""Personal data replaced by keyed surrogates of the same kind and form.

Emails, phone, card, bank account and social security numbers, IP addresses,
secrets and titled names are found with one regular expression, and the names then
wherever else their text has them capitalised.  Each gets a surrogate derived from
a secret key and its own canonical form, so that every mention of an entity,
however it is written, gets the same one.  Surrogates that clash with each other or with an
entity of the corpus are drawn again, so that different entities stay different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, free_name, read_table, staged

# Titles that tell a name's gender.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Signor|Господин"

# Repeated groups are bounded: Java's matcher recurses for each repetition.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,8}"
SECRET = r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\p{L}\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"(?<![\p{L}\d])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d.-])"
CARD = r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?![\p{L}\d])"
# A look at the next characters first is cheaper than one at those before.
ACCOUNT = r"(?=[A-Z]{2}\d)(?<![\p{L}\d])[A-Z]{2}(?=(?:[A-Z ]{0,5}\d){10})\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\d])"
SOCIAL = r"(?=\d{3}-)(?<![\p{L}\d.-])\d{3}-\d{2}-\d{4}(?![\p{L}\d]|[.-]\d)"
LONG_ADDRESS = r"(?=[0-9a-fA-F]{1,4}:)(?<![\p{L}\d:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\p{L}\d:])"
# O'Brien and Meier-Schulz are whole names; the endings of Smith's and Smith'll aren't part of them.
NAME_WORD = r"\p{Lu}(?=\p{L}|['’]\p{L}{3})\p{L}*(?:['’]\p{L}{3,}|-\p{L}+){0,4}"
NAME = rf"(?<!\p{{L}})(?:{FEMALE_TITLES}|{MALE_TITLES})\.? {NAME_WORD}(?: {NAME_WORD})?"
PRIVATE = "|".join((EMAIL, SECRET, ADDRESS, LONG_ADDRESS, ACCOUNT, SOCIAL, PHONE, CARD, NAME))

# Letters that surrogate names are spelled with, by script.
SPELLING = {"latin": ("bdfgklmnprstvz", "aeiou", "a", "n"), "cyrillic": ("бвгдзклмнпрст", "аеиоу", "а", "н")}


def _sql(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parts(entity: str) -> str:
    """SQL: the entity's parts (kind, word); a name has its title, given name and surname."""
    gender = f"if({entity} rlike {_sql(f'^(?:{FEMALE_TITLES})[. ]')}, 'female', 'male')"
    kind = (
        f"case when {entity} like '%@%' then 'email' when {entity} rlike '^[0-9a-fA-F]{{32,}}$' then 'secret'"
        f" when {entity} like '%:%' then 'long address' when {entity} rlike '^[A-Z]{{2}}[0-9]{{2}}' then 'account'"
        f" when {entity} rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then 'social'"
        f" when {entity} rlike {_sql(r'^\d{1,3}([.]\d{1,3}){3}$')} then 'address'"
        f" when {entity} rlike {_sql(r'^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$')} then 'phone' else 'card' end"
    )
    words = f"split({entity}, ' ')"
    named = (
        f"transform({words}, (w, i) -> named_struct('kind', case when i = 0 then 'title'"
        f" when i = size({words}) - 1 then 'surname' else {gender} end, 'word', w))"
    )
    return f"if({entity} rlike {_sql(r'^\p{L}+[.]? \p{Lu}')}, {named}, array(named_struct('kind', {kind}, 'word', {entity})))"


def canonical(kind: str, word: str) -> str:
    """SQL: the form that all ways to write an entity share."""
    digits = f"regexp_replace({word}, '[^0-9]', '')"
    return f"case when {kind} in ('phone', 'card', 'social') then {digits} when {kind} = 'account' then replace({word}, ' ', '') else {_lower(word)} end"


def _lower(word: str) -> str:
    return f"""lower(translate({word}, '’', "'"))"""


def known_names(entities: str) -> str:
    """SQL: the names (word, kind) among a text's entities; Meier-Schulz comes before Meier."""
    named = f"filter(flatten(transform({entities}, m -> {parts('m')})), p -> p.kind in ('surname', 'female', 'male'))"
    return f"sort_array(array_distinct(transform({named}, p -> named_struct('word', {_lower('p.word')}, 'kind', p.kind))), false)"


def private_pattern(names: str) -> str:
    """SQL: the regular expression for private data and for a text's known names without a title."""
    words = f"""replace(array_join(transform({names}, n -> n.word), '|'), "'", "['’]")"""
    word = f"{_sql(r'(?<!\p{L})(?=\p{Lu})(?iu:')}, {words}, {_sql(r')(?!\p{L})')}"
    return f"if(size({names}) > 0, concat({_sql(PRIVATE + '|')}, {word}, '(?: ', {word}, ')?'), {_sql(PRIVATE)})"


def mention_parts(mention: str, names: str) -> str:
    """SQL: like parts, also for known names without a title."""
    kind = f"coalesce(get(filter({names}, n -> n.word = {_lower('w')}), 0).kind, 'surname')"
    untitled = f"exists({names}, n -> n.word = {_lower(f"substring_index({mention}, ' ', 1)")})"
    return f"if({untitled}, transform(split({mention}, ' '), w -> named_struct('kind', {kind}, 'word', w)), {parts(mention)})"


def _spelled(script: str, kind: str, v: str, attempt: str) -> str:
    consonants, vowels, female, male = SPELLING[script]
    letter = lambda letters: f"substr('{letters}', {v % 'i'} % {len(letters)} + 1, 1)"
    letters = f"array_join(transform(sequence(0, 5 + 2 * {attempt}), i -> if(i % 2 = 0, {letter(consonants)}, {letter(vowels)})), '')"
    return f"initcap(concat({letters}, case {kind} when 'female' then '{female}' when 'male' then '{male}' else '' end))"


def surrogate(kind: str, word: str, attempt: str, secret: str) -> str:
    """SQL: what replaces ``word``: letters, digits and hex digits change, form and separators stay.

    A number keeps its first digit, a card number whether its check digit is
    right, an email its last domain label, a bank account its country.  Later
    attempts give longer names and emails, and every eighth a longer number, so
    that there are always enough surrogates.
    """
    digest = f"sha2(concat_ws('|', {_sql(secret)}, {kind}, {canonical(kind, word)}, {attempt}), 512)"
    v = "cast(conv(substr(h, 2 * ((%s) %% 64) + 1, 2), 16, 10) as int)"
    plain, word = word, "w"
    at = r"length(regexp_replace(left(w, i - 1), '[^\\p{L}\\p{N}]', ''))"
    drawn = v % at
    letter = lambda first, n: f"chr({ord(first)} + {drawn} % {n})"
    changed = (
        f"case when {kind} = 'long address' then if(substr({word}, i, 1) = ':', ':', substr('0123456789abcdef', {drawn} % 16 + 1, 1))"
        f" when {kind} = 'account' and i <= 2 then substr({word}, i, 1)"
        f" when {kind} = 'email' and i > length({word}) - length(substring_index({word}, '.', -1)) then substr({word}, i, 1)"
        f" when substr({word}, i, 1) rlike '[0-9]' then if({kind} in ('phone', 'card') and {at} = 0, substr({word}, i, 1), cast({drawn} % 10 as string))"
        f" when substr({word}, i, 1) rlike {_sql(r'\p{Lu}')} then {letter('A', 26)} when substr({word}, i, 1) rlike {_sql(r'\p{L}')} then {letter('a', 26)}"
        f" else substr({word}, i, 1) end"
    )
    spelled = f"array_join(transform(sequence(1, length({word})), i -> {changed}), '')"
    address = "concat_ws('.', " + ", ".join(f"1 + {v % i} % 254" for i in range(4)) + ")"
    names = f"if({word} rlike {_sql(r'\p{IsCyrillic}')}, {_spelled('cyrillic', kind, v, attempt)}, {_spelled('latin', kind, v, attempt)})"
    digits = "regexp_replace({}, '[^0-9]', '')".format
    fits = f"filter(sequence(0, 9), d -> luhn_check(concat({digits('left(b, length(b) - 1)')}, d)) = luhn_check({digits(plain)}))"
    card = f"transform(array({spelled}), b -> concat(left(b, length(b) - 1), get({fits}, {v % 63} % size({fits}))))[0]"
    hexed = f"left(repeat(h, length({word}) div 128 + 1), length({word}))"
    made = (
        f"case {kind} when 'title' then {word} when 'address' then {address} when 'card' then {card}"
        f" when 'secret' then if({word} = upper({word}), upper({hexed}), {hexed})"
        f" when 'female' then {names} when 'male' then {names} when 'surname' then {names} else {spelled} end"
    )
    longer = (
        f"case when {kind} = 'email' then concat(repeat('a', {attempt}), {plain})"
        f" when {kind} in ('phone', 'card', 'social', 'account') then concat({plain}, repeat('0', {attempt} div 8)) else {plain} end"
    )
    return f"transform(array({longer}), w -> transform(array({digest}), h -> {made})[0])[0]"


def settle_clashes(entities: DataFrame, secret: str) -> DataFrame:
    """Rows (kind, entity, attempt) for entities whose first surrogates clashed.

    A surrogate may neither be another entity's nor name an entity that the
    corpus itself has.  One of several claimants keeps it, the others draw again.
    """
    made = f"{canonical('kind', surrogate('kind', 'entity', 'attempt', secret))} as made"
    drawn = staged(entities.selectExpr("kind", "entity", "0 as attempt").selectExpr("*", made), "surrogates")
    while True:
        taken = drawn.groupBy("kind", "made").agg(F.min("entity").alias("keeper"), F.count(F.lit(1)).alias("n"))
        real = entities.select("kind", F.col("entity").alias("made"), F.lit(True).alias("real"))
        clashes = taken.join(real, ["kind", "made"], "left").where("n > 1 or real")
        losers = drawn.join(clashes, ["kind", "made"]).where("real or entity <> keeper").select("kind", "entity")
        losers = staged(losers, "clashes")
        if losers.isEmpty():
            return drawn.where("attempt > 0").select("kind", "entity", "attempt")
        again = losers.withColumn("lost", F.lit(1))
        retried = drawn.join(again, ["kind", "entity"], "left").selectExpr("kind", "entity", "attempt + coalesce(lost, 0) as attempt")
        drawn = staged(retried.selectExpr("*", made), "surrogates")


def replace_private(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the number of mentions replaced.

    A name that follows a title is replaced wherever its text has it
    capitalised.  All other characters of a text stay as they are.  NULL stays
    NULL; equal texts change alike, and so do all mentions of an entity under the
    same ``secret``.  A column of ``docs`` called n_replaced is replaced.
    """
    kept = docs.drop("n_replaced")
    found = F.regexp_extract_all("text", F.lit(PRIVATE), F.lit(0))
    key, again = free_name(kept.columns, "text_hash"), free_name(kept.columns, "again")
    mentions = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(found).alias("m")).selectExpr("text_hash", f"inline({parts('m')})")
    mentions = staged(mentions.where("kind <> 'title'").selectExpr("text_hash", "kind", f"{canonical('kind', 'word')} as entity").distinct(), "mentions")
    retries = staged(settle_clashes(staged(mentions.select("kind", "entity").distinct(), "entities"), secret), "retries")
    # An entry for each entity that a text mentions at most.
    later = mentions.join(broadcast_if_small(retries), ["kind", "entity"]).groupBy(F.col("text_hash").alias(key)).agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "entity"), "attempt"))).alias(again)
    )
    attempt = f"coalesce({again}[concat_ws('|', p.kind, {canonical('p.kind', 'p.word')})], 0)"
    renamed = f"array_join(transform({mention_parts('m', 'names_')}, p -> {surrogate('p.kind', 'p.word', attempt, secret)}), ' ')"
    rebuilt = f"array_join(zip_with(split(text, pattern_, -1), transform(found_, m -> {renamed}), (a, b) -> concat(a, coalesce(b, ''))), '')"
    matched = kept.withColumn(key, F.xxhash64("text")).join(broadcast_if_small(staged(later, "later-draws")), key, "left").drop(key)
    spotted, names, pattern = (free_name(matched.columns, k) for k in ("found", "names", "pattern"))
    known = matched.withColumn(spotted, found).withColumn(names, F.expr(known_names(spotted))).withColumn(pattern, F.expr(private_pattern(names)))
    known = known.withColumn(spotted, F.expr(f"if(size({names}) > 0, regexp_extract_all(text, {pattern}, 0), {spotted})"))
    rebuilt = rebuilt.replace("found_", spotted).replace("names_", names).replace("pattern_", pattern)
    return known.withColumns(
        {
            "text": F.expr(f"if(size({spotted}) > 0, {rebuilt}, text)"),
            "n_replaced": F.greatest(F.size(spotted), F.lit(0)),
        }
    ).drop(spotted, names, pattern, again)


def replace_in_documents(spark: SparkSession, tables_dir: str, secret: str = "corpus-surrogates") -> DataFrame:
    """Every document with its personal data replaced; callers outside tests pass a ``secret`` of their own."""
    return replace_private(read_table(spark, tables_dir, "documents").select("doc_id", "text"), secret)
