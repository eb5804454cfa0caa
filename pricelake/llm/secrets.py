"""Detect leaked credentials: a broad regex finds candidates and a random forest filters out false positives.

Uses only DataFrame functions, so no Python runs on the executors. The typical workflow is to run
``find_candidates``, manually label a subset with ``is_secret``, ``train`` on that subset, and ``scan``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    concat,
    explode,
    greatest,
    left,
    lit,
    log2,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    right,
    sha2,
    size,
    split,
    substr,
    substring_index,
    transform,
    xxhash64,
    zip_with,
)

from pricelake.llm.forest import Forest, Node
from pricelake.llm.jobs import bounded_sample, materialize
from pricelake.operators.joins import join_group_aggregates
from pricelake.storage.scratch import Scratch

# A candidate is a private key, a password in a URL, an assigned value, or a long token that is not a plain word.
ASSIGNMENT_PATTERN = r"[=:]>?[ \t]*+[\"']?"
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,40}-----)?",
        r":[!-~&&[^\"'@/:]]{6,}+(?=@)",
        ASSIGNMENT_PATTERN + r"(?!//)[!-~&&[^\"',;]]{6,}+",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?![\w+/-]))[\w+/-]++(?:\.[\w-]{8,}+){0,2}={0,2}",
    ]
)
CONTEXT_CHARS = 48

# Keywords matched against a candidate's context, value and path. The forest learns the importance of each group.
CREDENTIAL_WORDS = "access api apikey auth authorization bearer credential key pass passwd password pwd secret token"
NON_SECRET_WORDS = "checksum commit digest etag example file hash id integrity md name request revision sha uuid version"
PLACEHOLDER_WORDS = (
    "changeme dummy example here placeholder redacted sample test todo xxxx your"
)
PATH_WORDS = (
    "test spec fixture mock example sample",
    "doc readme .md .rst .txt",
    ".env config settings credential secret deploy .ini .yml .yaml .properties",
    "lock .sum vendor .min. .svg",
)
# Well-known provider token prefixes.
SECRET_PREFIX_PATTERN = r"^(?:-----BEGIN |AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-|eyJ)"


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Extract all candidate secrets from the full ``text`` in a single linear-time pass.

    Returns ``doc_id``, ``path``, ``start`` (in code points), ``value`` and the text ``before`` and ``after`` it.
    """
    text = make_valid_utf8("text")
    matched = docs.select(
        "doc_id", F.col(path_col).cast("string").alias("path"), text.alias("text")
    )
    matched = matched.withColumn(
        "matches", explode(array(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)))
    )
    matched = matched.filter(size("matches") > 0).select(
        "doc_id",
        "path",
        "matches",
        split("text", CANDIDATE_PATTERN).alias("gaps"),
        xxhash64("text").alias("version"),
    )
    gap = F.col("gaps")[F.col("place")]
    prefix = regexp_extract("match", f"^{ASSIGNMENT_PATTERN}", 0)
    candidates = matched.select(
        "*", posexplode("matches").alias("place", "match")
    ).select(
        *("doc_id", "path", "version", "place"),
        (F.length(gap) + F.length("match")).alias("advance"),
        substr("match", F.length(prefix) + 1).alias("value"),
        right(concat(gap, prefix), lit(CONTEXT_CHARS)).alias("before"),
        left(F.col("gaps")[F.col("place") + 1], lit(CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "version").orderBy("place")
    )
    start = (end - F.length("value")).alias("start")
    return candidates.distinct().select(
        "doc_id", "path", start, "value", "before", "after"
    )


def build_dictionary(docs: DataFrame, min_count: int = 5) -> DataFrame:
    """Return each standalone ``word`` of 3 to 24 letters, lowercased, that occurs at least ``min_count`` times."""
    words = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z]{3,24}+(?=[.,;:!?]?(?!\S))"), 0
    )
    counts = (
        docs.select(explode(words).alias("word"))
        .groupBy(lower("word").alias("word"))
        .count()
    )
    return materialize(counts.filter(F.col("count") >= min_count).select("word"))


def train(
    findings: DataFrame,
    dictionary: DataFrame,
    max_rows: int = 50_000,
    n_trees: int = 24,
    depth: int = 8,
) -> Forest:
    """Fit a random forest on a sample of at most ``max_rows`` distinct candidates labelled with ``is_secret``.

    Rows with a null value or label are ignored. If none remain, the forest classifies every candidate as a secret.
    """
    columns = ["value", "path", "before", "after", "is_secret"]
    labelled = (
        findings.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
    )
    with Scratch(findings.sparkSession) as scratch:
        sample = materialize(
            bounded_sample(materialize(labelled, scratch), max_rows, *columns), scratch
        )
        if sample.isEmpty():
            return Forest([Node(left=0, right=0, chance=1.0)], roots=[0], depth=1)
        examples = (
            _with_features(sample, dictionary)
            .orderBy(xxhash64(*columns))
            .limit(max_rows)
        )
        examples = examples.select(
            "features", F.col("is_secret").cast("double").alias("label")
        )
        return Forest.fit(materialize(examples, scratch), n_trees, depth)


def scan(
    docs: DataFrame,
    forest: Forest,
    dictionary: DataFrame,
    path_col: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify candidates into ``doc_id``, ``path``, ``start``, ``end``, ``sha256``, ``probability``, ``is_secret`` rows.

    Raw values are not returned. Null or empty texts yield no candidates, long texts are never truncated, and a
    null path is treated as empty. Rows are deduplicated on id, path and text, even if the id is null. The
    threshold is inclusive. Other columns are ignored, and empty input produces an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        scored = _with_features(
            materialize(find_candidates(docs, path_col), scratch), dictionary
        ).select(
            *("doc_id", "path", "start"),
            (F.col("start") + F.length("value")).alias("end"),
            sha2("value", 256).alias("sha256"),
            forest.probability(F.col("features")).alias("probability"),
        )
        return materialize(scored).withColumn(
            "is_secret", F.col("probability") >= threshold
        )


def _with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    keyed = candidates.withColumn("value_key", xxhash64("value"))
    words = keyed.select(
        "value_key", posexplode(_split_words(F.col("value"))).alias("place", "word")
    ).distinct()
    coverage = words.join(dictionary.select("word"), "word", "left_semi").groupBy(
        "value_key"
    )
    enriched = join_group_aggregates(
        keyed,
        coverage.agg(F.sum(F.length("word")).alias("n_known")),
        ["value_key"],
        "left",
    )
    features = [*_value_features(F.col("value")), *_context_features()]
    return enriched.withColumn(
        "features", array(*(coalesce(col.cast("double"), lit(0.0)) for col in features))
    )


def _value_features(value: Column) -> list[Column]:
    """Build features for length, dictionary coverage, character classes, character transitions and entropy."""
    length = greatest(F.length(value), lit(1))
    characters = split(value, "")

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(replace(value, character)) / length
        return acc - probability * log2(probability)

    deltas = zip_with(
        characters,
        F.slice(characters, 2, length),
        lambda prev, curr: F.ascii(curr) - F.ascii(prev),
    )
    return [
        length,
        F.col("n_known") / length,
        *map(
            match_rate,
            ("[a-z]", "[A-Z]", "[0-9]", "[0-9a-fA-F]", "[-_./]", r"[${}<>()\[\]*]"),
        ),
        *map(
            match_rate,
            (
                "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+",
                "[0-9][A-Za-z]",
                "[a-z][A-Z]",
                "(?i)[aeiou][^aeiou\\W\\d]",
            ),
        ),
        size(F.filter(deltas, lambda delta: delta.isin(0, 1))) / length,
        aggregate(array_distinct(characters), lit(0.0), add_entropy_term),
        value.rlike(SECRET_PREFIX_PATTERN),
        _contains_any(value, PLACEHOLDER_WORDS),
    ]


def _context_features() -> list[Column]:
    """Build features from the path, neighbouring words on the same line, and surrounding delimiters."""
    before = reverse(_split_words(substring_index("before", "\n", -1)))
    after = _split_words(substring_index("after", "\n", 1))
    neighbours = F.slice(before, 1, 1), F.slice(before, 2, 2), F.slice(after, 1, 3)
    keyword_groups = [
        lit(words.split()) for words in (CREDENTIAL_WORDS, NON_SECRET_WORDS)
    ]
    return [
        *(_contains_any(F.col("path"), words) for words in PATH_WORDS),
        *(
            size(array_intersect(context, keywords))
            for context in neighbours
            for keywords in keyword_groups
        ),
        F.col("before").rlike(ASSIGNMENT_PATTERN + r"\z"),
        F.col("before").rlike("[\"']\\z"),
        F.col("after").startswith("@"),
    ]


def _split_words(text: Column) -> Column:
    """Split prose or an identifier in any naming style into lowercase words."""
    return transform(
        regexp_extract_all(text, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0),
        lambda word: lower(word),
    )


def _contains_any(text: Column, words: str) -> Column:
    return text.rlike("(?i)" + "|".join(rf"\Q{word}\E" for word in words.split()))
