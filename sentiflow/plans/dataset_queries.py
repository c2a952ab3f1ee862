"""Jobs over the JSON-lines feature files of a catalog folder.

The ``feature_lines`` table holds one row per line of every feature file
(``path``, 1-based ``line_no``, raw ``line``); the split is the folder after
``features/`` in the path.  Every file of a split is read and repeated lines
count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.config import BATCH_SIZE, NUM_EPOCHS, SHUFFLE_SEED
from sentiflow.functions.text import WHITESPACE_CLASS
from sentiflow.operators import batching
from sentiflow.session import new_scratch_path
from sentiflow.sources.catalog import read_table
from sentiflow.sources.feature_files import fail_on_invalid, feature_lines, invalid_lines, valid_records


def classified_lines(spark: SparkSession, base: str) -> DataFrame:
    return feature_lines(read_table(spark, base, "feature_lines"))


def valid_lines(spark: SparkSession, base: str) -> DataFrame:
    return valid_records(classified_lines(spark, base))


def read_feature_lines(spark: SparkSession, base: str) -> DataFrame:
    """Valid feature records with parsed features, sentiment and twitterid."""
    return valid_lines(spark, base).select("split", "path", "line_no", "features", "sentiment", "twitterid")


def invalid_feature_lines(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined lines with the first reason they would break training."""
    return invalid_lines(classified_lines(spark, base))


def dataset_stats(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows, batches of 100, invalid and blank lines per split."""
    return batching.dataset_stats(classified_lines(spark, base))


def number_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """Gapless 0-based position of each valid record within its split."""
    keys = valid_lines(spark, base).select("split", "path", "line_no")
    return batching.number_records(keys).select("split", "path", "line_no", "idx")


def assign_batches(spark: SparkSession, base: str) -> DataFrame:
    """Batch of 100 of each valid record, and the size of that batch."""
    keys = valid_lines(spark, base).select("split", "path", "line_no")
    return batching.assign_batches(keys, BATCH_SIZE).select("split", "path", "line_no", "batch_id", "batch_size")


def run_load_dataset_job(spark: SparkSession, base: str, output: str, *, strict: bool = False, mode: str = "errorifexists") -> None:
    """Load the feature files into tables under ``output``.

    ``records`` holds the valid records with position, batch, label in 0..1 and
    features; ``quarantine`` the invalid lines with their reason; ``report``
    rows and batches per split.  With ``strict`` an invalid line fails the job
    instead, with an error that names it.
    """
    lines = classified_lines(spark, base).persist()
    numbered = batching.number_records(
        valid_records(fail_on_invalid(lines) if strict else lines).select("split", "path", "line_no", "label", "features")
    )
    batch = F.floor(F.col("idx") / BATCH_SIZE).cast("bigint").alias("batch_id")
    records = numbered.select("split", "path", "line_no", "idx", batch, "label", "features")
    records.write.mode(mode).parquet(f"{output}/records")
    invalid_lines(lines).write.mode(mode).parquet(f"{output}/quarantine")
    batching.dataset_stats(lines).write.mode(mode).parquet(f"{output}/report")
    lines.unpersist()


def load_split_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Run the loading job into a fresh folder and read its records back."""
    out = new_scratch_path(spark, "dataset")
    run_load_dataset_job(spark, base, out)
    return spark.read.parquet(f"{out}/records")


def repeat_epochs(spark: SparkSession, base: str) -> DataFrame:
    """Every valid record once per epoch for 10 epochs, with label and batch."""
    records = valid_lines(spark, base).select("split", "path", "line_no", "label")
    numbered = batching.number_records(records)
    repeated = batching.repeat_epochs(numbered, NUM_EPOCHS)
    return repeated.select(
        "split",
        "path",
        "line_no",
        F.col("epoch").cast("int").alias("epoch"),
        F.floor(F.col("idx") / BATCH_SIZE).cast("bigint").alias("batch_id"),
        "label",
    )


def count_batches(records: DataFrame, batch_size: int = BATCH_SIZE) -> int:
    """Number of batches of ``batch_size`` in a set of records."""
    n = records.count()
    return (n + batch_size - 1) // batch_size


def shuffle_batches(spark: SparkSession, base: str) -> DataFrame:
    """Seeded order of the train split's batches for each of 10 epochs."""
    train = valid_lines(spark, base).where(F.col("split") == "train").select("path")
    return batching.shuffle_batches(spark, count_batches(train), epochs=NUM_EPOCHS, seed=SHUFFLE_SEED)


def feature_id_usage(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each id in valid train records, and records holding it."""
    train = valid_lines(spark, base).where(F.col("split") == "train")
    from sentiflow.operators.word_stats import occurrence_counts

    return occurrence_counts(train, "features", [], item_col="id").select(
        F.col("id").cast("int").alias("id"), "n", "n_rows"
    )


# --- SQL statements of what the queries above return (DuckDB) ---------------------

CLASSIFIED_LINES_CTE = r"""
WITH l AS (
  SELECT path, line_no, line,
         regexp_extract(path, '(?:^|/)features/([^/]+)/', 1) AS split,
         regexp_matches(line, '^""" + WHITESPACE_CLASS + r"""*$') AS blank,
         try_cast(line AS JSON) AS j
  FROM feature_lines
),
c AS (
  SELECT *,
         coalesce(NOT blank AND j IS NOT NULL AND json_type(j) = 'OBJECT'
           AND json_type(j, '$.features') = 'ARRAY'
           AND json_array_length(j, '$.features') = 140
           AND list_bool_and(list_transform(json_extract(j, '$.features[*]'),
                                            lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')))
           AND json_type(j, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS valid
  FROM l
)"""

NUMBER_FEATURE_ROWS_SQL = CLASSIFIED_LINES_CTE + """
SELECT split, path, line_no, (row_number() OVER (PARTITION BY split ORDER BY path, line_no) - 1)::BIGINT AS idx
FROM c WHERE valid
"""
ASSIGN_BATCHES_SQL = CLASSIFIED_LINES_CTE + """,
n AS (SELECT split, path, line_no,
             (row_number() OVER (PARTITION BY split ORDER BY path, line_no) - 1) // 100 AS batch_id
      FROM c WHERE valid)
SELECT split, path, line_no, batch_id::BIGINT AS batch_id,
       (count(*) OVER (PARTITION BY split, batch_id))::BIGINT AS batch_size
FROM n
"""
DATASET_STATS_SQL = CLASSIFIED_LINES_CTE + """
SELECT split,
       count(*) FILTER (WHERE valid)::BIGINT AS n_rows,
       ceil(count(*) FILTER (WHERE valid) / 100)::BIGINT AS n_batches,
       count(*) FILTER (WHERE NOT blank AND NOT valid)::BIGINT AS n_invalid,
       count(*) FILTER (WHERE blank)::BIGINT AS n_blank
FROM c GROUP BY split
"""

_FEATURES_SQL = "CAST(json_extract(j, '$.features') AS INTEGER[])"
_LABEL_SQL = "json_extract(j, '$.sentiment')::DOUBLE / 4"

READ_FEATURE_LINES_SQL = CLASSIFIED_LINES_CTE + f"""
SELECT split, path, line_no, {_FEATURES_SQL} AS features,
       json_extract(j, '$.sentiment')::DOUBLE::BIGINT AS sentiment,
       json_extract(j, '$.twitterid')::BIGINT AS twitterid
FROM c WHERE valid
"""
INVALID_FEATURE_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT split, path, line_no,
       CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'json'
            WHEN json_type(j, '$.features') IS NULL OR json_type(j, '$.features') = 'NULL' THEN 'features_missing'
            WHEN json_type(j, '$.features') <> 'ARRAY'
                 OR NOT coalesce(list_bool_and(list_transform(json_extract(j, '$.features[*]'),
                                                              lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true)
                 THEN 'features_type'
            WHEN json_array_length(j, '$.features') <> 140 THEN 'length'
            ELSE 'sentiment_missing' END AS reason,
       CASE WHEN json_type(j, '$.features') = 'ARRAY' THEN json_array_length(j, '$.features')::INTEGER END AS n_features,
       json_extract(j, '$.twitterid')::BIGINT AS twitterid
FROM c WHERE NOT blank AND NOT valid
"""
LOAD_SPLIT_DATASET_SQL = CLASSIFIED_LINES_CTE + f""",
n AS (SELECT split, path, line_no, j,
             (row_number() OVER (PARTITION BY split ORDER BY path, line_no) - 1)::BIGINT AS idx
      FROM c WHERE valid)
SELECT split, path, line_no, idx, idx // 100 AS batch_id, {_LABEL_SQL} AS label, {_FEATURES_SQL} AS features
FROM n
"""
REPEAT_EPOCHS_SQL = CLASSIFIED_LINES_CTE + f""",
n AS (SELECT split, path, line_no, j,
             (row_number() OVER (PARTITION BY split ORDER BY path, line_no) - 1)::BIGINT AS idx
      FROM c WHERE valid)
SELECT split, path, line_no, e.epoch::INTEGER AS epoch, idx // 100 AS batch_id, {_LABEL_SQL} AS label
FROM n, range(1, 11) AS e(epoch)
"""
FEATURE_ID_USAGE_SQL = CLASSIFIED_LINES_CTE + f""",
t AS (SELECT row_number() OVER () AS rid, {_FEATURES_SQL} AS f FROM c WHERE valid AND split = 'train'),
u AS (SELECT rid, unnest(f) AS id FROM t)
SELECT id::INTEGER AS id, count(*)::BIGINT AS n, count(DISTINCT rid)::BIGINT AS n_rows FROM u GROUP BY id
"""
