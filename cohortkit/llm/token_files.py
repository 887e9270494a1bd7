"""Token files: texts as flat files of token ids that a training job maps into memory.

Each shard has three files: ``.bin`` with the ids of all its documents one after
another, ``.idx`` with the 64-bit offset of each document in them and of their
end, and ``.ids`` with the 64-bit document ids. A table beside them, ``shards``,
lists the shards in order with the number of tokens before each.
"""

from __future__ import annotations

import itertools
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for a null document id in the .ids files.
NO_ID = np.iinfo(np.int64).min


# A Latin word, with or without marks behind it: in Unicode's composed form as it stands, lower-cased letter by letter.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
PLAIN_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(MARKS)}]*)")


def word_encoder(tokenizer_json: str, cached_words: int = 400_000) -> Callable[[list[str]], list[np.ndarray]]:
    """A function that turns texts into arrays of ids, for tokenizers that drop white space.

    Such a tokenizer encodes each word alike wherever it stands, so every
    distinct word is encoded once and then looked up. If a trial on the first
    words shows that it also lower-cases and takes letters, and marks, as one piece, plain
    words go straight to its merge table, which is several times faster.
    ``cached_words`` bounds the memory of the lookup. Neither changes the ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    merge, known, pieces = tokenizer.model.tokenize, {}, {}
    latin = {c: tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)} if tokenizer.pre_tokenizer else {}

    def piece(text: str) -> bytes:
        found = pieces.get(text)
        if found is None:
            found = pieces[text] = array("I", [t.id for t in merge(text if text.isascii() else text.translate(latin))]).tobytes()
        return found

    def whole(words: list[bytes]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encodings]

    def plain(word: bytes) -> bytes | None:
        match = PLAIN_WORD.fullmatch(word.decode())
        if match is None:
            return None
        letters, marks = match.groups()
        return piece(letters.lower()) + piece(marks) if marks else piece(letters.lower())

    trial: list[bool] = []

    def encode(texts: list[str]) -> list[np.ndarray]:
        # bytes.split() splits at ASCII white space only, which every such tokenizer drops.
        words = [text.encode().split() for text in texts]
        if len(known) > cached_words:
            known.clear()
            pieces.clear()
        new = list(set(itertools.chain.from_iterable(words)).difference(known))
        if new and not trial:
            probe = [*new[:2_000], "Straße,".encode(), "ÉTÉ!?".encode(), f"a{MARKS}".encode()]
            trial.append(all(plain(w) in (None, ids) for w, ids in zip(probe, whole(probe), strict=True)))
        if trial and trial[0]:
            known.update((w, ids) for w in new if (ids := plain(w)) is not None)
            new = [w for w in new if w not in known]
        for block in range(0, len(new), 20_000):
            part = new[block : block + 20_000]
            known.update(zip(part, whole(part), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, w)), "<u4") for w in words]

    return encode


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    dtype: str = "<u4",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Write the ids of all texts, in ascending order of document id or of the ``order`` columns, and return the table of shards.

    Each text is followed by ``end_id``; a null or empty text has only that.
    Documents without an id come first; rows that share an id stand side by side,
    in the order of their texts. ``folder`` must be one that all executors reach. A repeated task
    writes files of its own, and only those of the successful one are listed.
    Other columns are not read. ``dtype`` is the type of an id on disk.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        encode, start, count = word_encoder(tokenizer_json), 0, 0
        largest = np.iinfo(dtype).max
        store.create_dir(root, recursive=True)
        with (
            store.open_output_stream(f"{root}/{name}.bin") as tokens,
            store.open_output_stream(f"{root}/{name}.idx") as offsets,
            store.open_output_stream(f"{root}/{name}.ids") as ids,
        ):
            for batch in batches:
                for at in range(0, len(batch), 500):
                    block = batch[at : at + 500]
                    encoded = [np.append(x, np.uint32(end_id)) for x in encode(block["text"].tolist())]
                    if max(x.max() for x in encoded) > largest:
                        raise ValueError(f"an id does not fit {dtype}")
                    ends = start + np.cumsum([len(x) for x in encoded], dtype="<i8")
                    tokens.write(np.concatenate(encoded).astype(dtype).tobytes())
                    offsets.write(np.append(start, ends[:-1]).astype("<i8").tobytes())
                    ids.write(block["id"].to_numpy("<i8").tobytes())
                    start, count = int(ends[-1]), count + len(block)
            offsets.write(np.array([start], "<i8").tobytes())
        if count:
            yield pd.DataFrame({"part": [part], "name": [name], "documents": [count], "tokens": [start], "dtype": [dtype]})

    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *(F.col(c).alias(f"by{i}") for i, c in enumerate(order or ())),
    )
    keys = [f"by{i}" for i in range(len(order or ()))] + ["id"]
    ordered = source.repartitionByRange(*keys).sortWithinPartitions(*keys, "text").select("id", "text")
    schema = "part int, name string, documents long, tokens long, dtype string"
    # One short row for each file: the sums over them give each file its base.
    shards = sorted(map(tuple, ordered.mapInPandas(write, schema).collect()))
    bases = itertools.accumulate((s[3] for s in shards), initial=0)
    spark = docs.sparkSession
    table = spark.createDataFrame([(*s, b) for s, b in zip(shards, bases, strict=False)], schema + ", base long")
    table.write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def map_token_files(
    spark: SparkSession, folder: str, describe: Callable[[pd.Series, np.ndarray, list[np.ndarray]], pd.DataFrame], schema: str
) -> DataFrame:
    """What ``describe`` makes of the documents of a folder of token files, a thousand at a time.

    It gets their ids, where they start (ids of all documents before each) and their token ids, mapped from the file.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)

        def mapped(path: str):
            return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)

        for shard in itertools.chain.from_iterable(b.itertuples() for b in batches):
            offsets = np.frombuffer(mapped(f"{root}/{shard.name}.idx").read(), "<i8")
            ids = np.frombuffer(mapped(f"{root}/{shard.name}.ids").read(), "<i8")
            tokens, width = mapped(f"{root}/{shard.name}.bin"), np.dtype(shard.dtype).itemsize
            for at in range(0, len(ids), 1_000):
                edges = offsets[at : at + 1_001]
                data = np.frombuffer(tokens.read_at(int(edges[-1] - edges[0]) * width, int(edges[0]) * width), shard.dtype)
                block = pd.Series(ids[at : at + 1_000], dtype="Int64")
                yield describe(block.mask(block == NO_ID), shard.base + edges[:-1], np.split(data, edges[1:-1] - edges[0]))

    shards = spark.read.parquet(f"{folder}/shards")
    # One task for each shard.
    return shards.repartitionByRange(max(1, shards.count()), "part").mapInPandas(read, schema)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: id, start (ids of all documents before it) and its ids."""

    def whole(ids: pd.Series, start: np.ndarray, tokens: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": ids, "start": start, "ids": [t.astype(np.int64) for t in tokens]})

    return map_token_files(spark, folder, whole, "doc_id long, start long, ids array<long>")
