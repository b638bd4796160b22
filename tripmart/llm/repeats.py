"""Remove passages that occur more than once in a corpus, found from fixed-block anchors.

Every text is cut into blocks of half a passage, and each repeated passage holds one whole block.
The blocks are the index; every rolling window of that length in the corpus probes it. A block
found in two places anchors the passages around it, and those that occur twice themselves join
into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import hashing, packing
from tripmart.llm.staging import discard, stage

#: Words that a passage must span to be removed where it recurs.
SPAN = 35

def _anchors(words: hashing.Words, block: int) -> np.ndarray:
    """Start positions of the whole blocks of every text."""
    starts = words.starts(block)
    return starts[(starts - words.bounds[words.texts()[starts]]) % block == 0]


def without_repeats(docs: DataFrame, *, text: str = "text", span: int = SPAN, column: str = "kept") -> DataFrame:
    """``docs`` with ``column``: the words left, joined by blanks, and how many there were and went.

    Words are separated by ASCII white space. A word goes if any window of ``span`` words over it
    also starts elsewhere, in another text or the same one; all copies of a passage go, the first
    included. What counts is the input, not what is left of it. Null and empty texts have no
    words, and shorter texts than a passage stay whole. A column already named ``column`` is replaced.
    """
    block = (span + 1) // 2
    buckets, chunks = packing.division(docs, text)
    docs = docs.drop(column)
    own = packing.chunk_of(docs, chunks)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = np.asarray(batch.column(0), np.int32)
            for part in hashing.slices(batch.column(1)):
                words = hashing.words(part, hashing.CASED)
                rows = packing.counted(words.hash_at(words.starts(block), block), None, buckets)
                at = _anchors(words, block)
                asked, own, _ = packing.distinct(words.hash_at(at, block), chunk[:len(part)][words.texts()[at]])
                chunk = chunk[len(part):]
                rows += packing.packed(asked, 0, own, buckets)
                yield from packing.hash_rows(rows).to_batches()

    def passages(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Windows around the anchors that recur."""
        found, hashes = np.unique(packing.unpacked(answers["hashes"], np.uint64)), [np.empty(0, np.uint64)]
        for part in packing.parts(texts["text"]) if len(found) else ():
            words = hashing.words(part, hashing.CASED)
            at = _anchors(words, block)
            near = np.zeros(len(words.hashes) + 1, np.int32)
            at = at[packing.within(words.hash_at(at, block), found)]
            np.add.at(near, np.maximum(at - (span - block), 0), 1)
            np.add.at(near, at + 1, -1)
            starts = words.starts(span)
            hashes.append(words.hash_at(starts[np.cumsum(near)[starts] > 0], span))
        return packing.hash_rows(packing.counted(np.concatenate(hashes), key[0].as_py(), buckets))

    def removal(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Texts without the words that a repeated window covers."""
        found, left, counts, gone = np.unique(packing.unpacked(answers["hashes"], np.uint64)), [], [], []
        for part in packing.parts(texts["text"]):
            words = hashing.words(part, hashing.CASED)
            starts = words.starts(span)
            starts = starts[packing.within(words.hash_at(starts, span), found)]
            edges = np.zeros(len(words.hashes) + 1, np.int32)
            edges[starts] += 1
            edges[starts + span] -= 1
            stays = np.cumsum(edges[:-1]) == 0
            for i, one in enumerate(part.to_pylist()):
                mask = stays[words.bounds[i]:words.bounds[i + 1]]
                split = (one or "").encode().split()
                left.append(b" ".join(split if mask.all() else [w for w, stay in zip(split, mask) if stay]).decode())
                counts.append(len(mask))
                gone.append(len(mask) - int(mask.sum()))
        result = pa.StructArray.from_arrays(
            [pa.array(left, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
            ["text", "n_words", "n_removed"])
        rest = texts["rest"].cast(packing.nullable(texts["rest"].type))
        return pa.table([rest, result], names=["rest", "result"])

    dealt = docs.select(own.alias("chunk"), F.col(text).alias("text"))
    asked = dealt.mapInArrow(probes, packing.PACKED)
    anchors = stage(asked.groupBy("bucket").applyInArrow(packing.answers, packing.ANSWER), "anchors")
    near = dealt.groupBy("chunk").cogroup(anchors.groupBy("chunk")).applyInArrow(passages, packing.PACKED)
    repeated = stage(near.groupBy("bucket").applyInArrow(packing.answers, packing.ANSWER), "repeats")
    discard(anchors)

    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    whole = docs.select(own.alias("chunk"), F.col(text).alias("text"), rest.alias("rest"))
    kinds = f"rest {whole.schema['rest'].dataType.simpleString()}, result struct<text:string,n_words:bigint,n_removed:bigint>"
    done = whole.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(removal, kinds)
    return done.select("rest.*", F.col("result").alias(column))
