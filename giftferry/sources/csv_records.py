"""Split CSV files into records using multiple tasks per file, even when quoted values contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes. However, each line's effect on the quote state
depends only on that line: it either ``keeps`` or resets the state, then optionally ``flips`` it. These transitions
compose, so a prefix scan over each split's lines, followed by another over one row per split, finds every record
boundary. Unlike simply counting quotes, this correctly handles a quote in the middle of an unquoted value.
"""

from __future__ import annotations

import codecs
import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import union_all
from giftferry.operators.lookups import lookup
from giftferry.sources.storage import materialize

# All lines of a record are shuffled to one task. An unclosed quote would send the rest of the file to that task, so
# the read fails if a record exceeds this size.
MAX_RECORD_BYTES = 64 << 20

_QUOTED = r'"(?:[^"]++|"")*+'
_IS_FRAGMENT = "begins_inside OR ends_inside"


@dataclass(frozen=True)
class Dialect:
    """CSV ``delimiter`` and ``encoding``. The encoding must be UTF-8 or an ASCII-compatible single-byte code page."""

    delimiter: str = ","
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\\\r\n':
            raise ValueError(
                "The delimiter must be one character, and no quote, backslash or line break"
            )
        code_page = bytes(range(256)).decode(self.encoding, "replace")
        if not (
            self._is_utf8
            or len(code_page) == 256
            and code_page.startswith(bytes(range(128)).decode())
        ):
            raise ValueError(
                f"{self.encoding} is neither UTF-8 nor a one-byte code page that extends ASCII"
            )

    @property
    def _is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name.startswith("utf-8")

    @property
    def ends_in_quotes(self) -> str:
        """A regular expression for the lines that begin a record and end inside a quoted value."""
        delimiter = rf"\x{{{ord(self.delimiter):x}}}"
        return rf'^(?:(?:{_QUOTED}"|(?!"))[^{delimiter}]*+{delimiter})*+{_QUOTED}\z'

    def decode(self, line: Column) -> Column:
        """Decode a line's bytes to text. Bytes that are undefined in the code page fall back to Latin-1."""
        if self._is_utf8:
            return line
        charmap = {
            chr(byte): bytes([byte]).decode(self.encoding, "ignore") or chr(byte)
            for byte in range(128, 256)
        }
        return F.translate(
            F.decode(line.cast("binary"), "ISO-8859-1"),
            "".join(charmap),
            "".join(charmap.values()),
        )


def header_names(header: str, dialect: Dialect = Dialect()) -> list[str]:
    return next(csv.reader([header], delimiter=dialect.delimiter), [])


def _prefix_scan(steps: DataFrame, partition_by: str, order: str) -> DataFrame:
    """Add ``kept`` and ``flipped``, the cumulative quote state transition of all preceding rows."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        steps.selectExpr(
            "*",
            f"count_if(flips) {window} AS n_flips",
            f"count(*) {window} = 0 AS is_first",
        )
        .selectExpr("*", f"max(if(keeps, NULL, n_flips)) {window} AS forgotten")
        .selectExpr(
            "* EXCEPT (n_flips, forgotten)",
            "forgotten IS NULL AS kept",
            "(n_flips - coalesce(forgotten, 0)) % 2 = 1 AS flipped",
        )
    )


def _merge_quoted_fragments(fragments_df: DataFrame, *keys: str) -> DataFrame:
    """Append each fragment that starts inside quotes to the preceding fragment with the same ``keys``."""
    record_number = f"count_if(NOT begins_inside) OVER (PARTITION BY {', '.join(keys)} ORDER BY split, line) AS number"
    sorted_fragments = "sort_array(collect_list(struct(split, line, text, begins_inside, ends_inside))) AS pieces"
    record_bytes = (
        f"sum(octet_length(text) + 1) OVER (PARTITION BY {', '.join(keys)}, number)"
    )
    size_error = f"raise_error(file || ' has a record of over {MAX_RECORD_BYTES} bytes. Is a quote never closed?')"
    return (
        fragments_df.selectExpr("*", record_number)
        .withColumn(
            "text",
            F.expr(f"if({record_bytes} > {MAX_RECORD_BYTES}, {size_error}, text)"),
        )
        .groupBy(*keys, "number")
        .agg(F.expr(sorted_fragments))
        .selectExpr(
            "file",
            *(
                f"pieces[0].{name} AS {name}"
                for name in ("split", "line", "begins_inside")
            ),
            r"array_join(pieces.text, '\n') AS text",
            "element_at(pieces, -1).ends_inside AS ends_inside",
        )
    )


def _strip_carriage_return(text: str) -> str:
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def split_records(
    spark: SparkSession,
    paths: str | list[str],
    larger_than: int = 0,
    dialect: Dialect = Dialect(),
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and records of the files whose size exceeds ``larger_than`` bytes.

    Each header row has the ``file`` and its first line as ``header``. Each record row has the ``file``, a ``place``
    sort key within that file and the unparsed ``record``. A record is flagged ``unclosed`` if the file ends inside its
    quotes, and ``garbled`` if it contains bytes that are invalid in the dialect's encoding, which become U+FFFD.

    Lines may end with LF or CRLF, and empty lines between records are skipped. Each task reads at most
    ``spark.sql.files.maxPartitionBytes``, unless the file's compression codec is not splittable.
    """
    raw_df = spark.read.text(paths, lineSep="\n").filter(
        f"_metadata.file_size > {larger_than}"
    )
    has_open_quote = f"RLIKE r'{dialect.ends_in_quotes}'"
    transitions_df = (
        raw_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "value AS text",
        )
        .withColumns(
            {
                "line": F.monotonically_increasing_id(),
                "text": dialect.decode(F.col("text")),
            }
        )
        .selectExpr("*", f"""contains(text, '"') AND text {has_open_quote} AS flips""")
        .selectExpr(
            "*",
            f"""NOT contains(text, '"') OR flips <> ('"' || text {has_open_quote}) AS keeps""",
        )
    )
    lines_df = materialize(_prefix_scan(transitions_df, "file, split", "line"))

    splits_df = lines_df.groupBy("file", "split").agg(
        F.expr("bool_and(keeps) AS keeps"),
        F.expr("max_by((keeps AND flipped) <> flips, line) AS flips"),
    )
    split_states_df = _prefix_scan(splits_df, "file", "split").selectExpr(
        "file", "split", "flipped AS enters_inside"
    )
    line_states_df = (
        lookup(lines_df, split_states_df, ["file", "split"], "inner")
        .selectExpr("*", "(kept AND enters_inside) <> flipped AS begins_inside")
        .withColumn("ends_inside", F.expr("(keeps AND begins_inside) <> flips"))
        .filter("split > 0 OR NOT is_first")
        .select("file", "split", "line", "text", "begins_inside", "ends_inside")
    )
    # Merge within each split first, leaving at most two fragments per split for the file-level merge.
    merged_df = _merge_quoted_fragments(
        line_states_df.filter(_IS_FRAGMENT), "file", "split"
    )
    complete_dfs = [
        df.filter(f"NOT ({_IS_FRAGMENT})") for df in (line_states_df, merged_df)
    ]
    clean_text = _strip_carriage_return("make_valid_utf8(text)")
    records_df = union_all(
        [*complete_dfs, _merge_quoted_fragments(merged_df.filter(_IS_FRAGMENT), "file")]
    ).selectExpr(
        "file",
        "struct(split, line) AS place",
        f"{clean_text} AS record",
        "ends_inside AS unclosed",
        "NOT is_valid_utf8(text) AS garbled",
    )
    headers_df = lines_df.filter("split = 0 AND is_first").selectExpr(
        "file", f"{clean_text} AS header"
    )
    return headers_df, records_df.filter("record <> ''")
