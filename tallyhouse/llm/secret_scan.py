"""Secret detection in text: a high-recall regex finds candidates, and a random forest filters out false positives.

The forest is trained with Spark ML on labelled findings and compiled to a SQL expression. Scanning is then a
projection of built-in functions, with no shuffle and no Python on the executors.

Every row is scanned independently and in full, including duplicates and rows with a null id. A null or empty text
has no candidates, a null path is treated as an empty string, and empty input gives an empty result.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    right,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import quote_identifier, sql_literal
from tallyhouse.llm.corpus import prefix_sums
from tallyhouse.runtime.scratch import staged

DICTIONARY_WORDS = 2000
MAX_FINDINGS = 100_000
TREES, DEPTH = 15, 9
SECRET_THRESHOLD = 0.5
REDACTION_MASK = "[SECRET]"
CONTEXT_CHARS = 48

# Keywords and markers in a candidate's value, context or path that help classify it.
_SECRET_NAMES = "token|secret|passw(?:or)?d|pwd|pass(?:phrase)?|key|credentials?|auth(?:orization)?|bearer"
_HARMLESS_NAMES = r"commit|revision|sha\d*|md5|hash|checksum|digest|etag|uuid|id|version|order|file|name|path|url"
_ISSUER_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN"
_PLACEHOLDERS = (
    r"example|sample|dummy|your|change_?me|placeholder|redacted|xxxx|\*\*\*\*|[<{]"
)
_EXAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme"
_CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.ya?ml|\.ini|\.properties"
)

_TOKEN_CHAR = r"[A-Za-z0-9_+/-]"
_KEY_LABEL = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_ASSIGNMENT_PATTERN = (
    rf"""(?i:{_SECRET_NAMES})["']?\]?[ \t]{{0,24}}(?:[=:]|:=|=>)[ \t]{{0,24}}"""
)
_AUTH_SCHEME_PATTERN = (
    r"(?<=(?i:authorization):[ \t]{0,24})(?i:bearer|basic|digest|token) "
)
CANDIDATE_PATTERN = "|".join(
    [
        # A complete private key block, with any content between its BEGIN and END markers.
        rf"-----BEGIN {_KEY_LABEL}(?:[^-]++|-(?!----(?:BEGIN|END) {_KEY_LABEL}))*+-----END {_KEY_LABEL}",
        # After '=' or ':': a value of any length assigned to a secret-like name, up to its closing quote on the same line...
        r"""(?<=[=:"'>\t]|[=:> \t] )(?:(?<=["'])(?!\w++://)(?:"""
        rf"""(?<={_ASSIGNMENT_PATTERN}[bru]?"(?:"")?)(?:[^"\\\r\n]++|\\.)++(?=")"""
        rf"""|(?<={_ASSIGNMENT_PATTERN}[bru]?'(?:'')?)(?:[^'\\\r\n]++|\\.|(?<!')''(?!'))++(?=')"""
        rf"""|(?<={_ASSIGNMENT_PATTERN}["'])[^\s"']++(?<!-----BEGIN)"""
        # ...any other long quoted value except a URL, an unquoted value of a secret-like name, or a password in a URL.
        r"""|(?<=[=:>]\s{0,3}["'])[^\s"']{8,}+(?=["']))"""
        rf"""|(?=[^\s"']{{8}}|[^\s"']{{0,6}}[\pL\pN])(?<={_ASSIGNMENT_PATTERN})(?!{_AUTH_SCHEME_PATTERN}|[bru]["'])"""
        r"""[^\s"']++(?<!-----BEGIN)"""
        r"|(?<=:)(?<=//[^\s:/@]{1,64}:)[^\s:/@]++(?=@))",
        # A long token containing a digit or a lowercase-to-uppercase transition, plus any dot-separated segments after it.
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{12}})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHAR}++(?<!-----BEGIN)"
        rf"(?:\.{_TOKEN_CHAR}{{8,}}+)*+={{0,2}}",
    ]
)


@dataclass(frozen=True)
class SqlRandomForest:
    """A random forest as SQL: `features` maps a candidate `c` to features `x`, and `vote` maps `x` to a secret probability."""

    features: str
    vote: str


def get_common_words(docs: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """Return the most frequent words of four or more ASCII letters, for use as the corpus dictionary."""
    words = docs.select(
        explode(regexp_extract_all("text", lit("[A-Za-z][a-z]{3,23}+"), 0)).alias(
            "word"
        )
    )
    word_counts = words.groupBy(lower("word").alias("word")).count()
    return [row.word for row in word_counts.orderBy(desc("count"), "word").take(limit)]


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = MAX_FINDINGS,
    num_trees: int = TREES,
    max_depth: int = DEPTH,
) -> SqlRandomForest:
    """Train a random forest on at most `max_findings` labelled findings, sampled deterministically by hash.

    Each finding has a `value`, the text `before` and `after` it, a `path` and the label `is_secret`. Findings without
    a value or label are skipped. If none remain, the forest classifies every candidate as a secret.
    """
    features_sql = _build_features_sql(dictionary)
    fields = {
        name: coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    }
    fields["before"] = right(fields["before"], lit(CONTEXT_CHARS))
    fields["after"] = left(fields["after"], lit(CONTEXT_CHARS))
    candidate = struct(*[column.alias(name) for name, column in fields.items()])
    labelled_df = findings.select(
        candidate.alias("c"), col("is_secret").cast("double").alias("label")
    )
    sample_df = (
        labelled_df.where("c.value <> '' AND label IS NOT NULL")
        .orderBy(xxhash64("c"), "label")
        .limit(max_findings)
    )
    with staged(
        sample_df.select(array_to_vector(expr(features_sql)).alias("features"), "label")
    ) as training_df:
        if training_df.isEmpty():
            return SqlRandomForest(features_sql, "1D")
        # With 0/1 labels, variance is equivalent to Gini impurity, and a leaf's mean is its fraction of secrets.
        model = RandomForestRegressor(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=0
        ).fit(training_df)
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return SqlRandomForest(
        features_sql, f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}"
    )


def find_secrets(
    docs: DataFrame,
    forest: SqlRandomForest,
    path_col: str = "source",
    threshold: float = SECRET_THRESHOLD,
) -> DataFrame:
    """Return one row per candidate: `doc_id`, `start` (0-based character offset), `length`, `probability` and `is_secret`.

    The value is reported only as `value_sha256`, so the report does not itself leak secrets.
    """
    scored_df = docs.select(
        "doc_id", _score_candidates(forest, path_col).alias("found")
    )
    segment_lengths = transform(
        "found",
        lambda segment: (length(segment["gap"]) + length(segment["value"])).cast(
            "bigint"
        ),
    )
    segments_df = scored_df.select(
        "doc_id", inline(arrays_zip("found", prefix_sums(segment_lengths).alias("end")))
    )
    return segments_df.where("found.value <> ''").select(
        "doc_id",
        (col("end") - length("found.value")).alias("start"),
        length("found.value").alias("length"),
        sha2("found.value", 256).alias("value_sha256"),
        col("found.probability"),
        (col("found.probability") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    forest: SqlRandomForest,
    path_col: str = "source",
    threshold: float = SECRET_THRESHOLD,
    mask: str = REDACTION_MASK,
) -> Column:
    """Return the `text` column with each secret replaced by `mask`. All other text and nulls are preserved."""

    def redact_segment(segment: Column) -> Column:
        return concat(
            segment["gap"],
            when(segment["probability"] >= threshold, mask).otherwise(segment["value"]),
        )

    return coalesce(
        array_join(transform(_score_candidates(forest, path_col), redact_segment), ""),
        col("text"),
    )


def _score_candidates(forest: SqlRandomForest, path_col: str) -> Column:
    """Split the text into an array of (`gap`, `value`, `probability`) segments, or null if it has no candidates.

    The last segment holds the trailing text and has an empty value.
    """
    pattern = sql_literal(CANDIDATE_PATTERN)
    # Extend the context past the previous candidate, which may be a short match between a name and its value.
    context_exprs = [
        f"right({part}, {CONTEXT_CHARS})"
        for part in ("get(cut.gaps, i - 1)", "get(cut.found, i - 1)", "gap")
    ]
    return expr(f"""
        CASE WHEN text RLIKE {pattern} THEN transform(
            array(named_struct('gaps', split(text, {pattern}), 'found', regexp_extract_all(text, {pattern}, 0))),
            cut -> transform(cut.gaps, (gap, i) -> named_struct(
                'gap', gap,
                'value', coalesce(get(cut.found, i), ''),
                'probability', CASE WHEN i < size(cut.found) THEN transform(
                    transform(
                        array(named_struct(
                            'value', cut.found[i],
                            'before', right(concat_ws('', {', '.join(context_exprs)}), {CONTEXT_CHARS}),
                            'after', left(cut.gaps[i + 1], {CONTEXT_CHARS}),
                            'path', coalesce(string({quote_identifier(path_col)}), ''))),
                        c -> {forest.features}),
                    x -> {forest.vote})[0] END)))[0]
        END""")


def _build_features_sql(dictionary: Sequence[str]) -> str:
    def match_ratio(pattern: str) -> str:
        return f"regexp_count(c.value, {sql_literal(pattern)}) / length(c.value)"

    def has_match(field: str, pattern: str) -> str:
        return f"double(c.{field} RLIKE {sql_literal(pattern)})"

    ngrams = sorted(
        {
            word.lower()[start : start + 4]
            for word in dictionary
            for start in range(len(word) - 3)
        }
    )
    in_dictionary = (
        f"stretch -> stretch IN ({', '.join(map(sql_literal, ['', *ngrams]))})"
    )
    features = [
        "double(length(c.value))",
        # Character class transitions and frequencies.
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])"),
        match_ratio("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        has_match("value", "^[0-9a-fA-F-]++$"),
        has_match("value", rf"(?:^|\s|\\n)(?:{_ISSUER_PREFIXES})"),
        # Dictionary coverage: the fraction of character 4-grams that occur in a dictionary word.
        f"size(filter(regexp_extract_all(lower(c.value), '(?=([a-z]{{4}}))'), {in_dictionary}))"
        " / greatest(length(c.value) - 3, 1)",
        has_match("value", f"(?i){_PLACEHOLDERS}"),
        has_match("path", f"(?i){_EXAMPLE_PATHS}"),
        has_match("path", f"(?i){_CONFIG_PATHS}"),
        # Context features from the surrounding text.
        has_match("before", rf"(?i)(?:{_SECRET_NAMES})(?: is)?\W*$|//[^\s:/@]+:$"),
        has_match("before", rf"(?i)(?<![a-z])(?:{_HARMLESS_NAMES})(?: is)?\W*$"),
        has_match("before", r"[=:]\W*$"),
        has_match("before", rf"""{_ASSIGNMENT_PATTERN}[bru]?["']+$"""),
        has_match(
            "before", r"""(?i)(?:pass(?:w(?:or)?d|phrase)?|pwd)\W*[=:]\W*[bru]?["']$"""
        ),
        has_match("after", r"^(?:@|/|\.[a-z])"),
    ]
    return f"array({', '.join(features)})"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Recursively convert the next node of a decision tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(x[{feature_index}] <= {threshold}D, {left_sql}, {right_sql})"
