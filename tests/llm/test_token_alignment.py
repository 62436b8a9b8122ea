"""Alignment of two tokenizers against one token at a time in plain Python."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise.llm import token_alignment
from churnwise.llm.vocabulary import rank_file


def plain(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    bytewise = Tokenizer.from_file(rank_file().replace(".tiktoken", ".json"))
    bytewise.encode_special_tokens = True
    tokens = {r: t for t, r in token_alignment.read_ranks(rank_file()).items()}
    piecewise = sentencepiece.SentencePieceProcessor(model_file=token_alignment.piece_file())

    def piece(i):
        name = piecewise.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if piecewise.is_byte(i) else name.replace("▁", " ").encode()

    rows = []
    for text in texts:
        raw, groups = f" {text}".encode(), []
        a = bytewise.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = piecewise.encode(text) if text else []
        if b"".join(map(piece, b)) == raw:
            ends, at, kinds = defaultdict(lambda: ([], [])), [0, 0], [(a, tokens.get), (b, piece)]
            for kind, (ids, name) in enumerate(kinds):
                for i in ids:
                    at[kind] += len(name(i))
                    ends[at[kind]][kind].append(i)
            group = [], []
            for _, (some, others) in sorted(ends.items()):
                group[0].extend(some)
                group[1].extend(others)
                if some and others:
                    groups.append(group)
                    group = [], []
        rows.append((a, b, groups) if groups else ([], [], []))
    links = [[(x, y) for some, others in groups for x in some for y in others] for _, _, groups in rows]
    held = Counter(pair for some in links for pair in set(some))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for (a, b, groups), some in zip(rows, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield len(a), len(b), len(groups), len(some), sum(held[p] == most[p[0]] for p in some), sum(held[p] for p in some), text


@pytest.mark.parametrize("chunk", [1, 5000, token_alignment.CHUNK])
def test_odd_texts(spark, odd_docs, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK", chunk)
    more = ["a<s>b </s> <|endoftext|>", "made▁up", "two  spaces\t\ttabs \r\n", " ", "Å ﬁ ไทย", "!!!! ---- 1234567", "\x00"]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id long, text string"), True)
    texts = docs.collect()
    wanted = Counter((d.doc_id, *row) for d, row in zip(texts, plain([d.text for d in texts])))
    found = token_alignment.align(docs.select(F.col("doc_id").alias("chunk"), "text"), "chunk").collect()
    assert Counter(map(tuple, found)) == wanted


def test_no_texts(no_docs):
    assert token_alignment.align(no_docs, "doc_id", "lang").collect() == []


def test_given_documents(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda groups: groups and hashlib.sha256(groups.encode()).hexdigest()
    wanted = Counter((d.doc_id, *row[:6], digest(row[6])) for d, row in zip(texts, plain([d.text for d in texts])))
    found = token_alignment.run_align_tokens(spark, odd).collect()
    assert Counter(map(tuple, found)) == wanted
