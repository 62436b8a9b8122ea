"""Each job over made-up odd documents, against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnwise.llm import byte_bpe, fingerprints, license_scan, packing, quality_rules, repeats, sharding, similarity_join, surrogates
from churnwise.llm.vocabulary import encoder, rank_file


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(odd_docs):
    found = Counter(tuple(r) for r in quality_rules.judge(odd_docs).select("doc_id", *quality_rules.COUNTS, "base_failed").collect())
    wanted = Counter()
    for d in odd_docs.collect():
        w, lines = words(d.text), [x for x in (d.text or "").split("\n") if words(x)]
        threes = Counter(zip(w, w[1:], w[2:]))
        again = {i + j for i in range(len(w) - 2) if threes[tuple(w[i : i + 3])] > 1 for j in range(3)}
        symbols = sum(c in "#*$%&|<>" for c in d.text or "")
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        wanted[(d.doc_id, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again), failed)] += 1
    assert found == wanted


def test_quality_limits_adapt(spark, no_docs):
    """Made-up sources: plain prose, one full of symbols, and a thin one; limits against numpy."""
    def text(i, symbols):
        return " ".join(f"w{i * 31 + j * j}" + "#" * (j % 100 < symbols) for j in range(100))

    rows = [(i, text(i, i % 3), "en", "prose") for i in range(90)] + [(i, text(i, 30 + i % 60), "en", "code") for i in range(100, 150)]
    rows += [(200, text(200, 95), "en", "prose"), (201, text(201, 95), "en", "code"), (202, text(202, 1), None, None)]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    group = {r[0]: r[2:] for r in rows}
    for r in found:
        usual = True
        for ratio, least in quality_rules.RATIOS.items():
            reach = []
            for same in (lambda d: group[d] == group[r.doc_id], lambda d: group[d][0] == group[r.doc_id][0]):
                values = [x[ratio] for x in found if same(x.doc_id)]
                low, high = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
                reach.append(high + max(quality_rules.SPREADS * (high - low), least))
                n = len(values) if len(reach) == 1 else n
            limit = (n * reach[0] + quality_rules.EVEN_AT * reach[1]) / (n + quality_rules.EVEN_AT)
            assert r[f"max_{ratio}"] == pytest.approx(limit)
            usual &= r[ratio] <= limit
        assert r.kept == (usual and not r.base_failed)
    assert quality_rules.judge(no_docs).count() == 0


def test_unusual_texts_of_a_source_go(spark):
    """Made-up texts: many symbols are unusual in one language and usual in the other."""
    def text(i, symbols):
        return " ".join(f"w{i * 31 + j * j}" + "#" * (j < symbols) for j in range(100))

    rows = [(i, text(i, 80 * (i % 2) + i % 3), ("en", "code")[i % 2], "a") for i in range(80)] + [(99, text(99, 80), "en", "a")]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.where("not kept").collect()] == [99]


def test_similar_texts(odd_docs):
    rows = similarity_join.similar_texts(odd_docs).collect()
    by_class = defaultdict(list)
    for r in rows:
        by_class[r.class_key].append(r.doc_id)
    groups = sorted((sorted(g, key=str) for g in by_class.values()), key=str)
    assert groups == sorted([[1, 2, 3], [4, 5], [6], [7], [7], [None], [9, 9], [10]], key=str)
    links = {r.doc_id: r.n_links for r in rows}
    assert (links[1], links[3], links[10]) == (1, 1, 0)
    assert sorted(r.doc_id or 0 for r in similarity_join.one_of_each(odd_docs).collect()) == [0, 1, 4, 6, 7, 7, 9, 10]


def test_links_at_the_limit(spark):
    """Made-up sets of 9 shingles, 8 of them shared by the first two texts: 8 / 10 is similar."""
    base = [f"w{i}" for i in range(13)]
    texts = [" ".join(base), " ".join([*base[:-1], "z"]), " ".join([*base[:-2], "y", "z"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = {r.doc_id: r.n_links for r in similarity_join.similar_texts(docs).collect()}
    assert links == {0: 1, 1: 1, 2: 0}


def test_repeated_strings(odd_docs):
    docs = odd_docs.collect()
    raw = [(d.text or "").encode() for d in docs]
    counts = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    wanted = Counter()
    for d, b in zip(docs, raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        wanted[(d.doc_id, int(gone.sum()), spans, np.frombuffer(b, np.uint8)[~gone].tobytes())] += 1
    found = repeats.remove_repeats(odd_docs).select("doc_id", "n_removed", "n_spans", "kept").collect()
    assert Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == wanted


def test_repeats_of_crowded_samples(odd_docs, monkeypatch):
    plain = repeats.remove_repeats(odd_docs).select("n_removed").collect()
    monkeypatch.setattr(repeats, "GROUP", 0)
    assert sorted(repeats.remove_repeats(odd_docs).select("n_removed").collect()) == sorted(plain)


def test_ids_and_round_trip(odd_docs):
    encode = encoder(rank_file()).encode_ordinary
    for r in byte_bpe.decode(byte_bpe.encode(odd_docs)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == encode(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_ids_of_long_words_and_wide_spaces(spark, no_docs):
    # Made-up texts: words of thousands of bytes, and white space of all kinds around spaces.
    chain = ["a" * 3001, "ab" * 700 + "aab" * 99, "".join(chr(0x4E00 + i * i % 997) for i in range(2000)), "=-" * 300]
    gaps = [f"{a}x{b}{c}y{a}" for a in ("", " ", "  ") for b in (" ", "\n", "\u3000", "\x1c") for c in ("", " ", "  ", " \t", "   ")]
    docs = spark.createDataFrame(list(enumerate(chain + gaps + [" ", "  ", "   "])), "doc_id long, text string")
    encode = encoder(rank_file()).encode_ordinary
    for r in byte_bpe.encode_and_decode(docs.withColumn("ids", F.lit("own"))).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == encode(r.text) and bytes(r.decoded).decode() == r.text
    assert byte_bpe.encode_and_decode(no_docs).count() == 0


def test_packing(odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(rank_file().replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    wanted = sorted([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2] for d in odd_docs.collect())
    docs = odd_docs.withColumn("doc_id", F.monotonically_increasing_id())
    rows = packing.pack(packing.cut(docs, "doc_id")).orderBy("doc_id", "piece").collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.start == len(texts[r.doc_id]) and r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 1024)
        texts[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(texts.values()) == wanted
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_plan_wastes_little():
    histogram = {n: (n * 37) % 91 + 1 for n in range(1, 1025)}
    slots = packing.plan(histogram)
    assert Counter({n: sum(b - a for m, a, b, *_ in slots if m == n) for n in histogram}) == Counter(histogram)
    used = 1 + max(s + (b - a - 1) // per for _, a, b, per, s, _ in slots)
    assert used <= 1.01 * sum(n * c for n, c in histogram.items()) / 1024


def test_licence_notices(spark):
    # Made-up texts around real notices.
    texts = [
        "Released under the terms of the MIT License.",
        "the MIT, license and the mit\nLicense",
        "Licensed under the Apache License, Version 2.0.",
        "licensed under the GNU General Public License as published by the Foundation, either version 3",
        "licensed under the GNU General Public rules",
        None,
    ]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").orderBy("doc_id").collect()
    assert [r.base_labels for r in rows] == ["mit", "mit", "apache", "gpl", "", ""]
    assert [r.labels for r in rows] == ["mit,mit-notice", "mit", "apache,apache-2.0", "gpl,gpl-notice", "", ""]
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].n_words) == (2, 1, 5, 7)


def test_licence_score_and_odd_texts(spark, no_docs):
    # Made-up texts: a notice that could begin at several words, a bare phrase, a repeated row, a very long text.
    both = "Released under the terms of the MIT License. See the MIT license."
    font = "This Font Software is licensed under the SIL Open Font License, Version 1.1."
    name = "Neither the name of Some Body nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = [both, both, font, name, name.replace("promote", "praise"), "plain words " * 100_000 + both, "", "the MIT license"]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id").orderBy("doc_id").collect()
    assert [r.score for r in rows] == [0.5, 0.5, 1, 1, 0, 0.5, 0, 0.25]
    assert [r.labels for r in rows[2:5]] == ["ofl", "bsd-no-endorsement", ""] and rows[5].first_word == 200_006
    assert license_scan.scan(no_docs, "doc_id").count() == 0


def test_surrogates(spark):
    # Made-up private data.
    texts = [
        "Mail jo.12@mail.example.com or +1 (555) 555-0100, then jo.12@mail.example.com again.",
        "Mrs. Ada Stone and Mr. Stone at 10.20.30.40 paid with 4111 1111 1111 1111.",
        "Version 1.2.3 of 2024-01-02 has 1,000 parts and costs 12.50.",
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in surrogates.replace(docs, "test key").orderBy("doc_id").collect()]
    mail = re.findall(r"\S+@\S+\w", new[0])
    assert mail[0] == mail[1] != "jo.12@mail.example.com" and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4},", new[0]) and "555-0100" not in new[0]
    name = re.match(r"Mrs\. (\w+a) (\w+) and Mr\. (\w+) at \d+\.\d+\.\d+\.\d+ paid with \d{4} \d{4} \d{4} \d{4}\.$", new[1])
    assert name and name[2] == name[3] != "Stone"
    assert new[2:] == texts[2:]


def test_surrogates_of_entities_alike(spark):
    # Made-up private data that differs only in case, hyphens or spaces.
    texts = ["Jo@x.org jo@X.org", "Mr. Hans-Peter Stone, Mr. Hans Peter, Mr. Hans-Peter", "Herr Петр Иванов"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    mails, names, other = (r.text for r in surrogates.replace(docs, "test key").orderBy("doc_id").collect())
    assert len(set(mails.split(" "))) == 1 and "x.org" not in mails.lower()
    assert re.fullmatch(r"Mr\. \w+-\w+ \w+, Mr\. \w+ \w+, Mr\. \w+-\w+", names)
    assert not re.search("Hans|Peter|Stone", names) and len(set(names.split(", "))) == 3
    assert re.fullmatch(r"Herr [А-я]+ [А-я]+", other) and "Иванов" not in other


def test_surrogates_of_numbers_abroad(spark):
    # Made-up private data.
    phones = ["+44 20 7946 0958", "+49 30 1234567", "06 12 34 56 78", "+34 912 345 678", "+15551234567", "020 7946 0958", "0612345678"]
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034"]
    addresses = ["2001:db8:0:0:0:0:0:1", "2001:DB8::1", "fe80::1ff:fe23:4567:890a"]
    plain = ["01.02.2024 12:30", "x[::2]", "std::map", "12:34:56", "088395838205801"]
    docs = spark.createDataFrame(list(enumerate(f"At {e}, THEN more" for e in phones + accounts + addresses + plain)), "doc_id long, text string")
    rows = surrogates.replace(docs, "test key").orderBy("doc_id").collect()
    new = [re.fullmatch("At (.*), THEN more", r.text)[1] for r in rows]
    assert [r.n_replaced for r in rows] == [1] * 13 + [0] * 5 and new[13:] == plain
    shape = lambda text: re.sub("[A-Z]", "A", re.sub(r"\d", "9", text))
    for old, made in zip(phones + accounts, new):
        assert made != old and shape(made) == shape(old) and made[:1] == old[:1]
    assert new[0][:3] == "+44" and new[4][:2] == "+1" and new[7][:2] == "DE" and "WEST" not in new[8]
    assert new[10] == new[11] != new[12] and not set(new[10:13]) & set(addresses)


def test_surrogates_of_one_address_in_two_spellings(spark, monkeypatch):
    # Made-up addresses. A second version would mean that the search never ends.
    made = surrogates.surrogate

    def first_only(key, version, *entity):
        assert version == 0
        return made(key, version, *entity)

    monkeypatch.setattr(surrogates, "surrogate", first_only)
    docs = spark.createDataFrame([(1, "01.2.3.4 and 1.2.3.4, 10.0.0.1 and 10.00.0.01")], "doc_id long, text string")
    assert surrogates.first_version(docs, "test key") == 0


def test_surrogates_in_very_long_texts(spark):
    # Made-up private data with many thousand parts.
    def texts(n):
        made = ["a@b" + ".c" * n, "Mr. " + "Ab" * n, "Mr. Ab" + "-Ab" * n, "Mr. " + "von " * n + "Ab", "Mr. Ab." + " Ab" * n + " Abs"]
        return spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")

    found = texts(100_000).select(F.regexp_count("text", F.lit(surrogates.ANY)).alias("n")).collect()
    assert [r.n for r in found] == [1] * 5
    rows = surrogates.replace(texts(5000), "test key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 1, 1, 2] and rows[4].text.endswith(" Abs")


def test_no_number_is_its_own_surrogate(spark):
    """All made-up numbers of two short formats: a permutation without fixed points."""
    n = F.col("id")
    texts = {"phone": F.format_string("0%02d %03d", n % 100, F.floor(n / 100)), "ip": F.format_string("1.2.%d.%d", F.floor(n / 256), n % 256)}
    for kind, text in texts.items():
        made = spark.range(5_000).select(text.alias("old")).withColumn("new", surrogates.surrogate("test key", 0, F.col("old"), F.lit(kind)))
        same, old, new = made.agg(F.count_if(F.col("old") == F.col("new")), F.countDistinct("old"), F.countDistinct("new")).first()
        assert (same, old) == (0, new)


def test_surrogates_of_later_mentions(spark):
    # Made-up private data.
    texts = [
        "Mrs. Ada Stone came. Ada Stone left; Stone wrote. STONE's stones, Stoneman.",
        "Ada Stone is not known here.",
        "O'Brien: Mr. J. Hans-Peter van O'Brien McDonald, Hans McDonald",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = surrogates.replace(docs, "test key").orderBy("doc_id").collect()
    first, last = re.match(r"Mrs\. (\w+) (\w+) ", rows[0].text).groups()
    assert rows[0].text == f"Mrs. {first} {last} came. {first} {last} left; {last} wrote. {last}'s stones, Stoneman."
    assert {first, last}.isdisjoint({"Ada", "Stone"}) and rows[0].n_replaced == 4 and rows[1].text == texts[1]
    alone, one, two, three, four, five, six = re.fullmatch(r"(\w+): Mr\. J\. (\w+)-(\w+) van (\w+) (\w+), (\w+) (\w+)", rows[2].text).groups()
    assert (alone, one, four) == (three, five, six) and not re.search("Brien|Hans|Peter|Donald", rows[2].text)


def test_fingerprints(odd_docs, no_docs):
    rows = fingerprints.with_next(odd_docs.where("doc_id < 7")).orderBy("doc_id").collect()
    assert [r.next_text for r in rows] == [r.text for r in rows[1:]] + [rows[0].text]
    assert rows[0].anchors == rows[1].anchors and rows[3].anchors == rows[4].anchors == []
    assert fingerprints.with_next(no_docs).count() == 0
    # Null and repeated ids: every text follows exactly one other.
    every = fingerprints.with_next(odd_docs.withColumn("anchors", F.lit("own"))).collect()
    assert Counter(r.text for r in every) == Counter(r.next_text for r in every) == Counter(d.text or "" for d in odd_docs.collect())


def likeness(spark, pairs):
    docs = spark.createDataFrame(pairs, "a string, b string").withColumn("id", F.monotonically_increasing_id())
    both = fingerprints.with_anchors(fingerprints.with_anchors(docs, "a", "x"), "b", "y")
    return fingerprints.with_likeness(both, "x", "y", "likeness").orderBy("id").collect()


def test_likeness_goes_by_place(spark):
    """Made-up texts, compared with a search of all distances between common anchors."""
    text = [f"w{i * i % 100_003}" for i in range(4000)]
    other = [f"v{i * i % 100_003}" for i in range(40_000)]
    swapped, copy = text[2000:] + text[:2000], text[:1500] + ["new"] * 3 + text[1510:]
    long = [other[:20_000] + text[:200] + other[20_000:], text[200:] * 5 + text[:200]]
    pairs = [(text, text), (text, copy), (text, swapped), (text, other), tuple(long), ([], []), (text, []), (["a"] * 900, ["a"] * 500)]
    rows = likeness(spark, [(" ".join(a), " ".join(b)) for a, b in pairs])
    for r in rows:
        x, y = ({v >> 33: (v & 0xFFFFFFFF) >> 1 for v in side} for side in (r.x, r.y))
        apart = [y[h] - x[h] for h in x.keys() & y.keys()]
        leeway = min(len(x), len(y)) * fingerprints.LEEWAY
        most = max((sum(0 <= b - a <= leeway for b in apart) for a in set(apart)), default=0)
        assert r.likeness == (most / (len(x) + len(y) - most) if x or y else 1)
    same, near, turned, none, shared, *_ = (r.likeness for r in rows)
    assert same == 1 and near > 0.95 and 0.3 < turned < 0.4 and none == 0 and shared > 0


def test_fingerprints_of_unspaced_and_short_texts(spark, tmp_path):
    # Made-up texts: two long ones without spaces, near copies around 160 characters, a short one.
    runs = ["".join(chr(start + i * i * 31 % 2003) for i in range(400)) for start in (0x4E00, 0x6000)]
    words = " ".join(f"w{i * 7919 % 1009:03}" for i in range(33))
    texts = [runs[0], runs[0][:200] + runs[1][:200], words[:159], words[:161], "one two three four", "one two three five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = fingerprints.run_fingerprint_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert 0.15 < rows[0].near_next < 0.6 and rows[2].near_next > 0.5 and 0 < rows[4].near_next < 1
    # An edited text has the fingerprint of a document with the same text.
    edited = texts[3][:81] + texts[4]
    twin = fingerprints.with_anchors(spark.createDataFrame([(edited,)], "text string"), "text", "anchors")
    assert rows[3].edited_fingerprint == twin.select(fingerprints.as_text(F.col("anchors"))).first()[0]


def test_shards(odd_docs):
    table = sharding.lookup_table([f"s{i}" for i in range(10)], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.lookup_table([f"s{i}" for i in range(9)], 1009)
    assert sum(a != b for a, b in zip(table, fewer)) < 400
    assert sharding.place(odd_docs.withColumn("slot", F.lit("x")), "doc_id").count() == odd_docs.count()


@pytest.mark.parametrize("docs", ["odd_docs", "no_docs"])
def test_stages(spark, docs, request):
    docs = request.getfixturevalue(docs).withColumns({"n_words": F.lit("own"), "kept": F.lit(1), "_0": F.lit(2.5)})
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.stored(stage(spark, docs, ""))
        assert name == "packing" or docs.columns == columns
    assert not (docs.count() and docs.where("sequence_id is null or offset is null").count())
