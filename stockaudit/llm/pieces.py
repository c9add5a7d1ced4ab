"""SentencePiece encoding and decoding of text columns."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.llm.piece_lattice import PieceTransducer, transducer
from stockaudit.llm.shingles import portions

MODEL_FILE = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """A model file's content. ``path`` is the file or the folder that holds
    ``piece_bpe_32k.model``; by default the folder named by TOKENIZER_DIR. It
    is read once where the job starts and travels to the tasks."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, MODEL_FILE) if os.path.isdir(path) else path, "rb") as file:
        return file.read()


def _ids(machine: PieceTransducer, texts: pa.Array) -> pa.ListArray:
    raw, offsets = machine.encode(texts.to_pylist()), [0]
    for r in raw:
        offsets.append(offsets[-1] + len(r) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(raw))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """Piece ids of a text as ``array<int>``; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        machine, whole = transducer(model), pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [_ids(machine, part.column(0)) for part in portions([whole], 0)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text of an array of piece ids; null for null."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        machine = transducer(model)
        return pa.array([None if r is None else machine.decode(r) for r in (x.as_py() for x in rows)], pa.string())

    return text(ids)


def add_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``n_pieces``; columns of these names are replaced."""
    rest = [c for c in docs.columns if c not in ("piece_ids", "n_pieces")]
    return (docs.select(*rest, encode_pieces("text", model).alias("piece_ids"))
            .withColumn("n_pieces", F.size("piece_ids").cast("long")))


def round_trips(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``restored``, whether
    decoding the ids gives the text again. It doesn't where a text holds
    U+2581, which the model can't tell from a space. A null text counts as
    empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for part in portions(batches, 1):
            ids = _ids(machine, part.column(1))
            numbers, ends = ids.values.to_numpy().tolist(), ids.offsets.to_pylist()
            restored = pa.array([machine.decode(numbers[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([
                part.column(0), ids, pc.list_value_length(ids).cast(pa.int64()),
                pc.equal(restored, part.column(1).cast(pa.string()))], names=["doc_id", "piece_ids", "n_pieces", "restored"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, "
                                "n_pieces long, restored boolean")
