"""Byte-level BPE as recursive queries.

A text is split into words by pattern. Every task collects the words it hasn't met
and encodes them together in DuckDB: rows hold the tokens of a word by position, a
join with the merge table finds the pairs that may be contracted, and each round
contracts every word's leftmost pair of lowest rank until none is left. Decoding
puts the bytes of the tokens together by ordered aggregation. Encoding follows the
number of different words, which is far below the number of tokens.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from churnwise.llm.vocabulary import PATTERN, rank_file, read_ranks
from churnwise.llm.workspace import documents

# Words a Python process remembers; beyond this it forgets those it hasn't met for longest.
REMEMBERED = 1_000_000
# Words in one query.
WORDS = 20_000
# Bytes from which a word counts as long: it goes through the query for long words, with the same result.
LONG = 256
# Bytes of text whose words are looked up together, and tokens that are decoded together.
TOGETHER = 4 << 20
DECODED = 500_000
# White space around a space: only there can a word reach over a space that doesn't begin it.
WIDE_SPACE = re.compile(r"\s (?:\s|\Z)").search

ENCODE = """
WITH RECURSIVE state(round, word, place, token, next_token, next_place) AS (
    SELECT 0, word, place, token, lead(token) OVER by_place, lead(place) OVER by_place
    FROM bytes WINDOW by_place AS (PARTITION BY word ORDER BY place)
    UNION ALL
    SELECT * FROM (
        WITH best AS (  -- lowest rank, then leftmost: packed as rank, place, next place
            SELECT word, min((merged::BIGINT << 24) + (place::BIGINT << 12) + next_place) AS pair
            FROM state JOIN merges ON token = left_token AND next_token = right_token
            GROUP BY word
        ), pair AS (
            SELECT best.word, (pair >> 24)::INT AS merged, ((pair >> 12) & 4095)::INT AS place,
                   (pair & 4095)::INT AS gone, state.next_token, state.next_place
            FROM best JOIN state ON state.word = best.word AND state.place = (pair & 4095)
        )
        SELECT round + 1, s.word, s.place,
               if(s.place = p.place, p.merged, s.token),
               CASE WHEN s.place = p.place THEN p.next_token
                    WHEN s.next_place = p.place THEN p.merged ELSE s.next_token END,
               if(s.place = p.place, p.next_place, s.next_place)
        FROM state s JOIN pair p ON s.word = p.word WHERE s.place <> p.gone
    )
)
SELECT list(token ORDER BY place) AS ids
FROM state JOIN (SELECT word, max(round) AS round FROM state GROUP BY word) USING (word, round)
GROUP BY word ORDER BY word
"""

# A long word needs many rounds. So each contracts the lowest pair wherever it stands, in a
# chain of equal tokens every other one, and changes rows instead of adding new ones. No
# merge makes a pair of lower rank than its own, so the order of contractions is the same.
ENCODE_LONG = """
WITH RECURSIVE state(word, place, token) USING KEY (word, place) AS (
    SELECT word, place, token FROM bytes
    UNION
    SELECT * FROM (
        WITH live AS (
            SELECT *, row_number() OVER by_place AS n, lead(token) OVER by_place AS next_token, lead(place) OVER by_place AS next_place
            FROM recurring.state WHERE token >= 0 AND word IN (SELECT word FROM state)
            WINDOW by_place AS (PARTITION BY word ORDER BY place)
        ), lowest AS (
            SELECT word, n, place, next_place, merged
            FROM live JOIN merges ON token = left_token AND next_token = right_token
            QUALIFY merged = min(merged) OVER (PARTITION BY word)
        ), chains AS (
            SELECT *, n - row_number() OVER (PARTITION BY word ORDER BY n) AS chain FROM lowest
        ), chosen AS (
            SELECT * FROM chains QUALIFY row_number() OVER (PARTITION BY word, chain ORDER BY n) % 2 = 1
        )
        SELECT word, place, merged FROM chosen UNION ALL SELECT word, next_place, -1 FROM chosen
    )
)
SELECT list(token ORDER BY place) AS ids FROM state WHERE token >= 0 GROUP BY word ORDER BY word
"""

DECODE = """
SELECT word, string_agg(piece, '' ORDER BY place) AS text
FROM tokens JOIN vocabulary USING (token) GROUP BY word
"""


class Memory(dict):
    """A dictionary of bounded size that forgets what wasn't looked up for longest."""

    def __init__(self) -> None:
        self.older: dict = {}

    def unknown(self, keys: set) -> list:
        """Those of ``keys`` that have no value; the others are ready to be looked up."""
        if len(self) > REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        missing = []
        for key in keys - self.keys():
            if key in self.older:
                self[key] = self.older[key]
            else:
                missing.append(key)
        return missing


class Codec:
    """Encodes and decodes with the ranks of one file, remembering the words it has encoded."""

    def __init__(self, path: str) -> None:
        import duckdb
        import regex

        self.ranks = ranks = read_ranks(path)
        self.split = regex.compile(PATTERN).findall
        # Ids of words, and of what stands between two spaces together with the first of them.
        self.ids, self.behind_space = Memory(), Memory()
        merges = np.array(
            [
                (ranks[t[:i]], ranks[t[i:]], rank)
                for t, rank in ranks.items()
                for i in range(1, len(t))
                if t[:i] in ranks and t[i:] in ranks
            ],
            np.int32,
        ).reshape(-1, 3)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", dict(zip(("left_token", "right_token", "merged"), merges.T)))
        # Latin-1 gives every byte one character.
        pieces = {"token": np.array(list(ranks.values()), np.int32), "piece": [t.decode("latin-1") for t in ranks]}
        self._table("vocabulary", pieces)

    def _table(self, name: str, columns: dict) -> None:
        rows = pa.table(columns)
        self.db.register("given", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _rows(self, name: str, data: np.ndarray, sizes: np.ndarray) -> None:
        word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._table(name, {"word": word, "place": place.astype(np.int32), "token": data})

    def _learn(self, words: set[str]) -> None:
        """Find the ids of all ``words``."""
        short, long = [], []
        for word in self.ids.unknown(words):
            raw = word.encode()
            if raw in self.ranks:
                self.ids[word] = np.array([self.ranks[raw]], "<u4").tobytes()
            else:
                (long if len(raw) >= LONG else short).append((word, raw))
        parts = [(ENCODE, short[low : low + WORDS]) for low in range(0, len(short), WORDS)]
        for query, some in [*parts, *((ENCODE_LONG, [one]) for one in long)]:
            data = np.frombuffer(b"".join(raw for _, raw in some), np.uint8)
            self._rows("bytes", self.bytes[data], np.array([len(raw) for _, raw in some]))
            found = self.db.sql(query).to_arrow_table()["ids"].combine_chunks()
            ids, ends = found.values.to_numpy().astype("<u4").tobytes(), found.offsets.to_numpy() * 4
            for (word, _), a, b in zip(some, ends[:-1].tolist(), ends[1:].tolist()):
                self.ids[word] = ids[a:b]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text.

        A word begins at every space that no other white space surrounds, so texts are cut
        at spaces first, and only what hasn't been met is split by pattern.
        """
        heads, rests = [], []
        for text in texts:
            head, *rest = [text] if WIDE_SPACE(text) else text.split(" ")
            heads.append(self.split(head))
            rests.append(rest)
        new = {part: self.split(f" {part}") for part in self.behind_space.unknown(set().union(*rests))}
        self._learn(set().union(*heads, *new.values()))
        for part, words in new.items():
            self.behind_space[part] = b"".join(map(self.ids.__getitem__, words))
        return [
            b"".join([*map(self.ids.__getitem__, head), *map(self.behind_space.__getitem__, rest)])
            for head, rest in zip(heads, rests)
        ]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """Bytes of each text from its ids."""
        texts, low = [b""] * len(encoded), 0
        sizes = np.array([len(ids) // 4 for ids in encoded])
        ends = np.cumsum(sizes)
        while low < len(encoded):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[low] + DECODED)))
            tokens = np.frombuffer(b"".join(encoded[low:high]), "<u4").astype(np.int32)
            self._rows("tokens", tokens, sizes[low:high])
            for word, text in self.db.sql(DECODE).fetchall():
                texts[low + word] = text.encode("latin-1")
            low = high
        return texts


@functools.cache
def _codec(path: str) -> Codec:
    return Codec(path)


def _coded(df: DataFrame, source: str, ranks: str | None, *steps: str) -> DataFrame:
    """``df`` with a binary column for each step: ``encode`` makes ``ids``, ``decode`` makes ``decoded``."""
    path = ranks or rank_file()
    targets = [{"encode": "ids", "decode": "decoded"}[s] for s in steps]
    head = df.drop(*targets) if source != "ids" else df.drop("decoded")
    schema = StructType([*head.schema, *(StructField(t, BinaryType()) for t in targets)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            rows = max(1, int(batch.num_rows * TOGETHER / max(TOGETHER, batch[source].nbytes)))
            for low in range(0, batch.num_rows, rows):
                some = batch.slice(low, rows)
                values = some[source].fill_null(b"" if source == "ids" else "").to_pylist()
                for step, target in zip(steps, targets):
                    values = getattr(codec, step)(values)
                    some = some.append_column(target, pa.array(values, pa.binary()))
                yield some

    return head.mapInArrow(run, schema)


def encode(df: DataFrame, ranks: str | None = None) -> DataFrame:
    """``df`` with ``ids``, the little-endian 32-bit token ids of ``text``; a null text is empty."""
    return _coded(df, "text", ranks, "encode")


def decode(df: DataFrame, ranks: str | None = None) -> DataFrame:
    """``df`` with ``decoded``, the bytes that the ids in ``ids`` stand for."""
    return _coded(df, "ids", ranks, "decode")


def encode_and_decode(df: DataFrame, ranks: str | None = None) -> DataFrame:
    """Both in one pass, so that a task needs one Python process: ``decoded`` comes from ``ids``."""
    return _coded(df, "text", ranks, "encode", "decode")


def run_encode_documents(spark: SparkSession, source: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded bytes."""
    return encode_and_decode(documents(spark, source).select("doc_id", "text")).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
