"""Formatting a table of turns, and checking the output by reading it back."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecost.llm.chat.compiler import compile_template
from lanecost.llm.chat.formats import (
    MARKED_TURNS,
    ChatFormat,
    make_escaper,
    parse_marked_turns,
    unescape,
)
from lanecost.llm.execution import use_small_batches

_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = MARKED_TURNS,
    *,
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` with ``loss_spans``.

    The spans give, in code points, what the template's ``generation`` blocks wrote. A conversation
    whose turns are numbered below ``turns_per_part`` is one row. A longer one is rendered by several
    tasks, one ``part`` for each such range of numbers; if numbers repeat so often that a range has
    more rows than that, it goes on in a further ``piece``. No turn is dropped.

    A null role or text is empty. Rows with equal turn numbers all count, ordered by role and text.
    Null turns come last, in a null part, and null ids are one conversation. Other columns are
    ignored, and an empty table gives no rows. A faulty template fails here, before any job runs.
    """
    use_small_batches(turns.sparkSession)
    render = compile_template(chat_format.template, chat_format.constants)
    escape_text = make_escaper(chat_format.control_strings)
    escape_role = make_escaper([*chat_format.control_strings, "\n"])

    def format_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, part), of_part in groupby(rows, itemgetter("conv_id", "part")):
            for piece, spoken in enumerate(batched(of_part, turns_per_part)):
                messages = [
                    {
                        "role": escape_role(row["role"]),
                        "content": escape_text(row["text"]),
                    }
                    for row in spoken
                ]
                text, spans = render(messages)
                yield {
                    "conv_id": conv_id,
                    "part": part,
                    "piece": piece,
                    "text": text,
                    "loss_spans": spans,
                }

    filled = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    parts = turns.select(
        "conv_id", floor(col("turn") / turns_per_part).alias("part"), "turn", *filled
    )
    ordered = parts.repartition("conv_id", "part").sortWithinPartitions(*parts.columns)
    columns = "part long, piece int, text string, loss_spans array<struct<start: int, end: int>>"
    return _map_rows(ordered, format_parts, columns)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``MARKED_TURNS`` again, and give one row of counts and SHA-256 digests for each id.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_sha256`` the
    unescaped text under the loss mask. Parts stream through the digests, so only one is in memory.
    """

    def digest_all(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            {"conv_id": conv_id, **_digest(parts)}
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part"), "piece"
    )
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_rows(ordered, digest_all, columns)


def _digest(parts: Iterable[dict]) -> dict:
    of_turns = hashlib.sha256()
    of_loss = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns = parse_marked_turns(part["text"])
        learned = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        of_turns.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        of_loss.update(learned.encode())
        counts["n_turns"] += len(turns)
        counts["loss_chars"] += len(learned)
        counts["formatted_chars"] += len(part["text"])
    return {
        **counts,
        "turns_sha256": of_turns.hexdigest(),
        "loss_sha256": of_loss.hexdigest(),
    }


def _map_rows(rows: DataFrame, transform, columns: str) -> DataFrame:
    """Stream each partition's rows through a generator of rows with ``conv_id`` and these columns."""
    schema = StructType.fromDDL(
        f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            transform(row for batch in batches for row in batch.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(run, schema)
