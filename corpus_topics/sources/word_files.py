"""Read the lexicon, stop word lists and user dictionaries from UTF-8 text files."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.operators.lexicon import STOP_LIST, USER_LIST, Lexicon

# Default stop words, used when none are provided: function words, boilerplate from official
# correspondence, and years with and without the Chinese year suffix.
FUNCTION_WORDS = (
    "的 了 和 与 及 或 在 是 对 为 把 被 我们 你们 他们 这个 那个 这些 那些 以及 或者 因为 所以 "
    "但是 如果 虽然 并且 已经 正在 可以 应当 其他 其中 以上 以下 the and for with from this that"
).split()
BOILERPLATE_WORDS = (
    "关于 根据 按照 有关 相关 如下 特此 附件 抄送 主送 印发 单位 情况 问题 工作".split()
)
YEARS = range(1900, 2100)


def default_stop_words() -> list[str]:
    """Return the built-in stop words."""
    years = [f"{year}{suffix}" for year in YEARS for suffix in ("", "年")]
    return [*FUNCTION_WORDS, *BOILERPLATE_WORDS, *years]


def read_lexicon_files(
    spark: SparkSession,
    lexicon_path: str,
    stop_paths: Sequence[str] = (),
    user_paths: Sequence[str] = (),
) -> Lexicon:
    """Read a lexicon and its word lists, using the built-in stop words if `stop_paths` is empty."""
    if stop_paths:
        stop_lines = read_lines(spark, stop_paths)
    else:
        stop_lines = spark.createDataFrame(pa.table({"line": default_stop_words()}))
    word_lists = stop_lines.select(F.lit(STOP_LIST).alias("list_name"), "line")
    if user_paths:
        word_lists = word_lists.union(
            read_lines(spark, user_paths).select(F.lit(USER_LIST), "line")
        )
    return Lexicon.parse(read_lines(spark, [lexicon_path]), word_lists)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` of the files, with a ``line_no`` that sorts by file path, then position.

    The sort key uses the input split and the position within it, so large files can be read in
    parallel.
    """
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = spark.read.text(list(paths))
    return lines.select(sort_key.alias("line_no"), F.col("value").alias("line"))
