"""Detect secrets in text. A high-recall regex extracts candidates, and a random forest filters out false positives.

The forest is trained with Spark ML and compiled to SQL, so a scan is a single projection with no shuffle or Python UDF.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.llm import columns, training
from filingmill.llm.columns import count_characters, let

# Candidate patterns: PEM private keys, values after "=" or ":", and long token-like strings other than plain words.
PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\\\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
ASSIGNED_VALUE_PATTERN = r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//)[\x21-\x7E&&[^"'`,;:=&@()\[\]]]{6,}={0,2}(?<!\.)"""
TOKEN_PATTERN = r"(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w-]{16,}+){0,4}(?:={1,2}+(?![\w\"']))?"
CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?:{PRIVATE_KEY_PATTERN}|{ASSIGNED_VALUE_PATTERN}|{TOKEN_PATTERN})"
)

# Publicly documented prefixes of access keys and tokens.
KEY_PREFIX_PATTERN = r"^(?:A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|hf_|npm_|eyJ|-----BEGIN)"
# Keywords in a candidate's context or document path that make it more or less likely to be a secret.
SECRET_KEYWORD_PATTERN = "passw|pwd|secret|token|key|auth|bearer|credential"
NON_SECRET_KEYWORD_PATTERN = r"sha\d|md5|hash|checksum|digest|commit|revision|uuid|etag|version|public|(?<![a-z])id(?![a-z])"
EXAMPLE_KEYWORD_PATTERN = "example|sample|dummy|fake|placeholder|replace"
EXAMPLE_PATH_PATTERN = r"test|example|sample|fixture|docs?/|readme|\.lock|\.md$"
CONFIG_PATH_PATTERN = r"\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.pem$"
CONTEXT_CHARS = 48

# Words that are common in identifiers and placeholders but appear in random keys only by chance.
DICTIONARY = tuple(
    """access account admin api application auth base basic bearer buffer build cache change class client code config
    connection content context control create data default delete demo dummy enter env error event example factory
    fake false field file format function get goes group handler header here host index input insert internal item key
    length list load local login manager message method model module name none null number object option output page
    pass password path placeholder private process project provider public read redacted replace request required
    resource response result sample secret server service session set setting source state store string system table
    temp test text the this time todo token true type update user util value version view word write your""".split()
)


@dataclass(frozen=True)
class SecretForest:
    """Decision trees compiled to SQL over a candidate's feature struct ``c``, and the feature extraction dictionary."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]


def fit_forest(
    findings: DataFrame,
    max_training_rows: int = 50_000,
    n_trees: int = 25,
    max_depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train the random forest on at most ``max_training_rows`` labelled findings.

    Each finding has the candidate's ``value``, the context ``before`` and ``after`` it, the document ``path``, and the
    label ``is_secret``. Rows without a value or label are ignored. With no training data there is no basis for
    rejecting candidates, so the model classifies all of them as secrets.
    """
    input_cols = ("value", "before", "after", "path")
    labelled = findings.select(*input_cols, "is_secret").filter(
        (F.col("value") != "") & F.col("is_secret").isNotNull()
    )
    sample = training.bounded_sample(labelled, labelled.columns, max_training_rows)
    features = _candidate_features(
        *(columns.null_to_empty(name) for name in input_cols), dictionary
    )
    train_df = sample.select(
        F.col("is_secret").cast("double").alias("label"), F.inline(F.array(features))
    ).persist()
    try:
        if train_df.isEmpty():
            return SecretForest(("1",), tuple(dictionary))
        feature_names = train_df.columns[1:]
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, maxBins=64, seed=0
        )
        model = classifier.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                train_df
            )
        )
    finally:
        train_df.unpersist()
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in model.trees
    )
    return SecretForest(tuple(trees), tuple(dictionary))


def scan(
    docs: DataFrame,
    forest: SecretForest,
    min_score: float = 0.5,
    replacement: str = "[SECRET]",
    *,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Score all candidates in each full text and redact those whose fraction of tree votes is at least ``min_score``.

    Adds ``n_candidates``, ``secrets`` (``start``, ``end`` and ``score``; offsets in code points, end exclusive) and
    ``redacted``, the text with each secret replaced. Existing columns with those names are overwritten. Null or empty
    text has no candidates and is unchanged, a null path is treated as empty, and duplicate rows get the same result.
    """
    text = F.col(text_col)
    path = columns.null_to_empty(path_col) if path_col else F.lit("")
    temp_col = columns.unique_column_name(docs, "scan")
    candidates = docs.withColumn(
        temp_col,
        F.explode_outer(
            F.array(
                _extract_candidates(
                    columns.null_to_empty(text), path, forest.dictionary
                )
            )
        ),
    )
    values = F.col(temp_col)["values"]
    gaps = F.col(temp_col)["gaps"]
    scores_expr = F.expr(
        f"transform({temp_col}.features, c -> ({' + '.join(forest.trees)}) / {len(forest.trees)})"
    )

    def build_result(scores: Column) -> Column:
        def build_finding(end: Column, index: Column) -> Column:
            start = end - F.length(values[index])
            return F.struct(
                start.alias("start"), end.alias("end"), scores[index].alias("score")
            )

        def redact_segment(gap: Column, index: Column) -> Column:
            value = F.when(F.get(scores, index) >= min_score, replacement).otherwise(
                F.get(values, index)
            )
            return F.concat_ws("", gap, value)

        end_offsets = _prefix_sums(
            F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
        )
        redacted = F.when(
            F.array_max(scores) >= min_score,
            F.array_join(F.transform(gaps, redact_segment), ""),
        )
        return F.struct(
            F.size(values).cast("long").alias("n_candidates"),
            F.filter(
                F.transform(end_offsets, build_finding),
                lambda finding: finding["score"] >= min_score,
            ).alias("secrets"),
            redacted.otherwise(text).alias("redacted"),
        )

    return columns.add_fields(candidates, let(scores_expr, build_result)).drop(temp_col)


def _extract_candidates(
    text: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Return a struct of candidate ``values``, the unmatched text around them (``gaps``) and their ``features``."""

    def build_struct(values: Column, gaps: Column) -> Column:
        def extract_features(value: Column, index: Column) -> Column:
            before = F.concat_ws("", F.get(values, index - 1), gaps[index])
            return _candidate_features(value, before, gaps[index + 1], path, dictionary)

        return F.struct(
            values.alias("values"),
            gaps.alias("gaps"),
            F.transform(values, extract_features).alias("features"),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array()
        )
        return let(gaps, lambda bound_gaps: build_struct(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), with_gaps)


def _candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)
    characters = F.split(value, "")
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    before, after = F.lower(F.right(before, F.lit(CONTEXT_CHARS))), F.lower(
        F.left(after, F.lit(CONTEXT_CHARS))
    )

    def count_sequential_or_repeated(codes: Column) -> Column:
        return F.size(
            F.filter(
                codes, lambda code, index: F.abs(code - F.get(codes, index - 1)) <= 1
            )
        )

    def follows_keyword(pattern: str) -> Column:
        return before.rlike(rf"(?:{pattern})\w*\W{{1,5}}\z")

    features = {
        "length": length,
        "class_changes": (
            F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        )
        / length,
        "small_steps": let(
            F.transform(characters, lambda char: F.ascii(char)),
            count_sequential_or_repeated,
        )
        / length,
        "distinct_characters": F.size(F.array_distinct(characters)),
        "digit_share": count_characters(value, "[0-9]+") / length,
        "capital_share": count_characters(value, "[A-Z]+") / length,
        "hex_share": count_characters(value, "[0-9A-Fa-f]+") / length,
        "key_prefix": value.rlike(KEY_PREFIX_PATTERN),
        "dictionary_coverage": count_characters(F.lower(value), dictionary_pattern)
        / length,
        "example_path": F.lower(path).rlike(EXAMPLE_PATH_PATTERN),
        "settings_path": F.lower(path).rlike(CONFIG_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "in_address": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
        "after_secret_word": follows_keyword(SECRET_KEYWORD_PATTERN),
        "after_harmless_word": follows_keyword(NON_SECRET_KEYWORD_PATTERN),
        "near_example_word": F.concat_ws(" ", before, after).rlike(
            EXAMPLE_KEYWORD_PATTERN
        ),
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a tree's ``toDebugString`` lines to nested SQL ``IF`` calls; Spark ML has no other public node API."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.split()[1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"IF(c.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes; appending to an array would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = F.pow(2, exponent).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - shift), F.lit(0)),
        )

    return F.aggregate(
        columns.indices(F.lit(0), F.ceil(F.log2(F.size(values) + 1))),
        values,
        add_shifted,
    )
