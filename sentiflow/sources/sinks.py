"""Writers for feature files, word lists and prepared vector files, and readers
for what they write.

Every writer takes an explicit save mode, ``errorifexists`` by default, so a
rerun fails or overwrites but never appends a second copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import WHITESPACE_CLASS
from sentiflow.sources.text_lines import read_numbered_lines

FEATURE_SCHEMA = "sentiment bigint, features array<int>"


def require_free(spark: SparkSession, path: str) -> None:
    """Fail if anything exists at ``path``."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(f"{path} exists already; name another path or ask for overwriting")


def publish(spark: SparkSession, writes: Mapping[str, Callable[[str], None]]) -> None:
    """Write outputs so that readers see each one whole, or not at all.

    ``writes`` maps each output path, which must be free, to a function that writes
    to the path it is given.  That is a hidden folder beside the output; once all
    are written, each is renamed, which never replaces or mixes with anything that
    has appeared there meanwhile.  If a write fails, nothing is published and the
    hidden folders are removed.  One path is published in a single step.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    staged = {}
    for path in writes:
        require_free(spark, path)
        target = hadoop.Path(path)
        staged[path] = target, hadoop.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    try:
        for path, write in writes.items():
            write(staged[path][1].toString())
        for target, source in staged.values():
            system = source.getFileSystem(conf)
            context = hadoop.FileContext.getFileContext(system.makeQualified(source).toUri(), conf)
            no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            context.rename(system.makeQualified(source), system.makeQualified(target), no_options)
    except BaseException:
        for _target, source in staged.values():
            source.getFileSystem(conf).delete(source, True)
        raise


def write_features(
    df: DataFrame,
    output: str | Mapping[str, str],
    *,
    mode: str = "errorifexists",
    split_col: str = "split",
) -> None:
    """Write ``sentiment`` and ``features`` as JSON lines, one folder per split.

    ``output`` is either a root folder (one ``split=<name>`` folder per split)
    or a mapping from split name to its own output path, which must
    name every split that occurs.  The files hold only
    the two fields; a null field is left out of its line.  Unless existing output
    is overwritten, readers see the features of all splits or none, also when the
    job fails halfway.
    """
    spark = df.sparkSession
    fields = df.select("sentiment", "features", split_col)
    whole = mode in ("error", "errorifexists")
    if isinstance(output, str):
        writer = fields.write.partitionBy(split_col)
        if whole:
            publish(spark, {output: writer.json})
        else:
            writer.mode(mode).json(output)
        return
    fields = fields.persist()
    unlisted = fields.where(~F.coalesce(F.col(split_col).isin(list(output)), F.lit(False))).select(split_col).first()
    if unlisted:
        fields.unpersist()
        raise ValueError(f"no output path for split {unlisted[0]!r}; nothing was written")
    writers = {path: fields.where(F.col(split_col) == split).select("sentiment", "features").write for split, path in output.items()}
    if whole:
        publish(spark, {path: writer.json for path, writer in writers.items()})
    else:
        for path, writer in writers.items():
            writer.mode(mode).json(path)
    fields.unpersist()


def read_written_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature files written by :func:`write_features` to a root folder."""
    return spark.read.schema(FEATURE_SCHEMA).json(root).select("sentiment", "features", "split")


def write_lines_in_order(lines: DataFrame, order_col: str, text_col: str, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``text_col`` as text, one line per row in ``order_col`` order.

    The range-partitioned sort writes part files whose names follow the
    order, so reading the folder back in name order gives the lines in order.
    """
    lines.orderBy(order_col).select(text_col).write.mode(mode).text(path)


def write_vocabulary(word_list: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``(id, token)`` as one token per line in id order."""
    write_lines_in_order(word_list, "id", "token", path, mode=mode)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a word list: ``id`` is the 0-based line number, trailing space trimmed."""
    lines = read_numbered_lines(spark, path)
    token = F.regexp_replace("line", WHITESPACE_CLASS + "+$", "")
    return lines.select(F.col("line_index").alias("id"), token.alias("token"))


def write_word_vectors(prepared: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``(id, token, vector_text)`` as 'token v1 ... vN' lines in id order."""
    text = F.concat_ws(" ", F.col("token"), F.col("vector_text")).alias("value")
    write_lines_in_order(prepared.select("id", text), "id", "value", path, mode=mode)
