"""Which tokens of two tokenizers stand for the same stretch of text, and how often they meet.

Both tokenizers read the whole text. Where tokens of both end at one byte and a token that
begins with a space follows, the text is cut into windows, mostly of one word. The same
few windows make up most of any text, so each task aligns a window once and remembers the
result by the token ids.

How many documents hold a pair of tokens is a figure of the whole corpus. Texts are taken
in chunks that number their own pairs, so what is counted, and what comes back to the
texts, is one row for each chunk and pair, not for each token.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from churnwise.llm import textarrays as ta
from churnwise.llm.vocabulary import encoder, rank_file, read_ranks
from churnwise.llm.workspace import documents, stored

# Bytes of text in a chunk; one longer text forms a chunk of its own.
CHUNK = 2 << 20
# Windows whose alignment a Python process remembers.
REMEMBERED = 300_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def piece_file(folder: str | None = None) -> str:
    """The word piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the windows aligned so far."""

    def __init__(self, ranks: str, pieces: str) -> None:
        import sentencepiece

        self.bytewise = encoder(ranks).encode_ordinary
        self.piecewise = sentencepiece.SentencePieceProcessor(model_file=pieces)
        tokens = read_ranks(ranks)
        self.a_size = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_size[list(tokens.values())] = [len(t) for t in tokens]
        model = self.piecewise
        self.pieces = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.vocab_size())
        ]
        self.b_size = np.array([len(piece) for piece in self.pieces])
        numbers = range(max(len(self.a_size), len(self.b_size)))
        self.names = np.array([[f"{i}{sign}" for i in numbers] for sign in ",|;"], object)
        self.known: dict[tuple[bytes, bytes], tuple[bytes, int, str]] = {}

    def encode(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bytes and ids of both kinds; all are empty unless the tokens give back the text behind a space."""
        raw = b" " + text.encode()
        b = self.piecewise.encode(text)
        # Byte-level tokens always give back their text.
        if not text or b"".join(map(self.pieces.__getitem__, b)) != raw:
            return b"", np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        return raw, np.array(self.bytewise(" " + text), np.uint32), np.array(b, np.uint32)

    def align(self, windows: list[tuple[bytes, bytes]]) -> list[tuple[bytes, int, str]]:
        """Of each window: linked pairs as 64-bit a * 2**32 + b, number of groups and the groups in writing."""
        new = [w for w in windows if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = windows
        if new:
            self.known.update(zip(new, self._aligned(new)))
        return list(map(self.known.__getitem__, windows))

    def _aligned(self, windows: list[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, int, str]]:
        """The same for windows not met before, laid end to end."""
        a, b = (np.frombuffer(b"".join(ids), np.uint32) for ids in zip(*windows))
        a_to, b_to = (np.cumsum([len(x) // 4 for x in ids]) for ids in zip(*windows))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        shared = np.zeros(a_ends[-1] + 1, np.int8)
        shared[a_ends] += 1
        shared[b_ends] += 1
        a_last, b_last = shared[a_ends] == 2, shared[b_ends] == 2
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        others, some = _expand(a_group, np.flatnonzero(b_last) + 1)
        links = ((a[some].astype(np.int64) << 32) + b[others]).tobytes()
        link_to = [0, *(8 * np.searchsorted(some, a_to)).tolist()]
        # Ids with the sign that follows them, group by group, first the a and then the b.
        names = np.concatenate([self.names[a_last.astype(int), a], self.names[2 * b_last.astype(int), b]])
        names = names[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
        name_to = [0, *(a_to + b_to).tolist()]
        groups = _per_text(a_last, a_to).tolist()
        for i, n in enumerate(groups):
            yield links[link_to[i] : link_to[i + 1]], n, "".join(names[name_to[i] : name_to[i + 1]])[:-1]


@functools.cache
def _aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(ranks, pieces)


def _ends(ids: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.cumsum(size[ids]) if len(ids) else np.zeros(0, np.int64)


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text, given where each text's values end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def _expand(which: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all items of the lists ``which``, and for each the place in ``which`` that it comes from."""
    starts = np.concatenate([[0], ends[:-1]])[which]
    sizes = ends[which] - starts
    owner = np.repeat(np.arange(len(which)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + starts[owner], owner


def _chunk(aligner: Aligner, texts: list[str]) -> dict[str, pa.Array]:
    """What the texts of one chunk hold, text by text, and their different pairs in the first row."""
    raw, a, b, sizes = [], [], [], []
    for text in texts:
        one, some, others = aligner.encode(text)
        raw.append(one)
        a.append(some)
        b.append(others)
        sizes.append((len(one), len(some), len(others)))
    sizes = np.array(sizes)
    data = np.frombuffer(b"".join([*raw, b" "]), np.uint8)
    a, b = np.concatenate(a), np.concatenate(b)
    a_ends, b_ends = _ends(a, aligner.a_size), _ends(b, aligner.b_size)
    # Each text begins with a space, so the end of the one before is a cut too.
    cut = np.zeros(len(data), np.int8)
    cut[a_ends] += 1
    cut[b_ends] += 1
    cut = (cut == 2) & (data == 0x20)
    cuts = [np.append(0, np.flatnonzero(cut[e]) + 1) for e in (a_ends, b_ends)]
    # Windows are told apart by hash, and one of each kind is looked up by its ids.
    some, others = (ta.Spans(ta.mix(ids)).hash(c[:-1], c[1:]) for ids, c in zip((a, b), cuts))
    _, first, windows = np.unique(some ^ ta.mix(others), return_index=True, return_inverse=True)
    a_raw, b_raw = a.tobytes(), b.tobytes()
    spans = zip(*((4 * c[first + i]).tolist() for c in cuts for i in (0, 1)))
    aligned = aligner.align([(a_raw[i:j], b_raw[k:m]) for i, j, k, m in spans])
    ends = np.searchsorted(np.flatnonzero(cut), np.cumsum(sizes[:, 0]), side="right")
    words = [text for _, _, text in aligned]
    edges, order = [0, *ends.tolist()], windows.tolist()
    written = [";".join(map(words.__getitem__, order[i:j])) for i, j in zip(edges, edges[1:])]
    link_ends = np.cumsum([len(links) // 8 for links, _, _ in aligned], dtype=np.int64)
    links = np.frombuffer(b"".join([links for links, _, _ in aligned]), np.int64)
    pairs, links = np.unique(links, return_inverse=True)
    items, source = _expand(windows, link_ends)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    held, times = np.unique((text[source] << 32) + links[items], return_counts=True)
    own = pa.array(np.searchsorted(held >> 32, np.arange(len(texts) + 1)).astype(np.int32))
    held &= 0xFFFFFFFF
    found = [pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(held, minlength=len(pairs))]
    found = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in found], ["a", "b", "n"])
    groups = np.array([n for _, n, _ in aligned], np.int64)
    return {
        "n_a": pa.array(sizes[:, 1]),
        "n_b": pa.array(sizes[:, 2]),
        "n_groups": pa.array(_per_text(groups[windows], ends)),
        "n_links": pa.array(np.bincount(text[source], minlength=len(texts))),
        "groups": pa.array(written, pa.string()),
        "held": pa.ListArray.from_arrays(own, pa.array(held.astype(np.int32))),
        "times": pa.ListArray.from_arrays(own, pa.array(times.astype(np.int32))),
        "pairs": pa.ListArray.from_arrays(pa.array([0] + [len(found)] * len(texts), pa.int32()), found),
    }


def chunks(docs: DataFrame, *keep: str, groups: Column | None = None, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Alignment of every text within its chunk, written for the passes to come."""
    paths = ranks or rank_file(), pieces or piece_file()
    head = docs.select(F.monotonically_increasing_id().alias("chunk"), F.struct(*keep).alias("row"), "text")
    schema = StructType([*head.schema.fields[:2], *(StructField(c, LongType()) for c in COUNTS)])
    schema = schema.add("groups", "string").add("held", ArrayType(IntegerType())).add("times", ArrayType(IntegerType()))
    schema = schema.add("pairs", ArrayType(StructType([StructField(c, IntegerType()) for c in ("a", "b", "n")])))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*paths)
        for some, _, _ in ta.slices(batches, size=CHUNK):
            made = _chunk(aligner, some["text"].fill_null("").to_pylist())
            chunk = pa.array(np.full(len(some), some["chunk"][0].as_py()))
            yield pa.RecordBatch.from_pydict({"chunk": chunk, "row": some["row"], **made})

    return stored(head.mapInArrow(run, schema).withColumn("groups", F.col("groups") if groups is None else groups))


def linked_tokens(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): in how many documents two ids are linked, and whether no other b is linked to a in more."""
    pairs = stored(aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("documents")))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best"))


def align(docs: DataFrame, *keep: str, groups: Column | None = None, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Alignment of every text: ``keep`` with the counts of ``COUNTS``, ``n_best``, ``count_sum`` and ``groups``.

    Tokens a are byte-level, tokens b word pieces, both of the text behind a space and
    without special tokens. Texts are cut into groups wherever tokens of both end
    together; ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``. Every a is linked to
    every b of its group. ``count_sum`` adds up over the links how many documents hold
    the pair, and ``n_best`` counts the links no other of that a is more frequent than.

    The listing is about twice as long as the text. An expression ``groups`` over it, such
    as a digest, is kept in its place. A null or empty text has no tokens, nor has one that
    its pieces don't give back. Rows that repeat another are documents of their own. A
    column in ``keep`` may have any name but those of the results.
    """
    aligned = chunks(docs, *keep, groups=groups, ranks=ranks, pieces=pieces)
    own = aligned.select(F.col("chunk").alias("of"), F.posexplode("pairs").alias("place", "pair")).select("of", "place", "pair.a", "pair.b")
    counted = own.join(linked_tokens(aligned), ["a", "b"]).select("of", "place", "best", "documents")
    texts = aligned.drop("pairs")
    sums = [StructField(c, LongType()) for c in (*COUNTS, "n_best", "count_sum")]
    schema = StructType([aligned.schema["row"], *sums, aligned.schema["groups"]])

    def finish(texts: pa.Table, counted: pa.Table) -> pa.Table:
        held, times = texts["held"].combine_chunks(), texts["times"].combine_chunks()
        ends = np.cumsum(held.value_lengths().to_numpy())
        held, times = held.flatten().to_numpy(), times.flatten().to_numpy()
        place = counted["place"].to_numpy()
        for source, target in (("best", "n_best"), ("documents", "count_sum")):
            value = np.zeros(len(place), np.int64)
            value[place] = counted[source].to_numpy()
            texts = texts.append_column(target, pa.array(_per_text(value[held] * times, ends)))
        return texts.select(schema.names)

    both = texts.groupBy("chunk").cogroup(counted.groupBy("of"))
    return both.applyInArrow(finish, schema).select("row.*", *schema.names[1:])


def run_align_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Counts of every document's alignment and a digest of its groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align(documents(spark, source), "doc_id", groups=digest).withColumnRenamed("groups", "groups_sha256")
