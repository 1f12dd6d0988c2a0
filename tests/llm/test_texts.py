"""Jobs on texts against plain Python over the same small rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tractwise.llm import exact_dedup, language_model, license_rules, license_scan, piece_sampling, quality, shingle_join, simple8b, token_files

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def test_simple8b_returns_every_integer():
    rng = np.random.default_rng(0)
    for values in ([], [0], [2**63], [2**60 - 1, 2**60, 0, 1], rng.integers(0, 50_000, 1000).tolist(), [0] * 500, [*rng.integers(0, 3, 300).tolist(), 2**64 - 1]):
        values = np.array(values, dtype=np.uint64)
        words, starts = simple8b.pack(values)
        assert (simple8b.unpack(words, starts, len(values)) == values).all()


def test_token_files_hold_the_library_encoding(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", path, end_id=2)
    rows = token_files.read_token_index(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(path), 0
    for row, (i, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4"))), i
        start += len(ids)


def test_sampled_pieces_decode_and_repeat(docs, no_docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_sampling.encode_pieces(docs, model)
    first = {r["doc_id"]: r for r in encoded.collect()}
    assert all(r["lossless"] for r in first.values())
    again = {r["doc_id"]: r["ids"] for r in piece_sampling.encode_pieces(docs.repartition(5), model).collect()}
    assert again == {i: r["ids"] for i, r in first.items()}
    assert first[7]["ids"] != first[8]["ids"]  # equal texts, different keys
    assert {r["doc_id"]: r["text"] for r in piece_sampling.decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in texts.items()}
    assert piece_sampling.encode_pieces(no_docs, model).count() == 0


def test_sampling_follows_the_exact_path_weights():
    import pyarrow as pa

    own = piece_sampling.PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {b: i for i, b in enumerate(own.bytes_of) if len(b) > 1 or i > 258}

    def paths(rest: bytes) -> list[tuple[tuple[int, ...], float]]:
        return [((i, *tail), own.weight[i] + w) for n in range(1, len(rest) + 1) if (i := pieces.get(rest[:n])) for tail, w in paths(rest[n:])] if rest else [((), 0.0)]

    weights = {p: math.exp(w) for p, w in paths(b" the")}
    ids, bounds = own.encode(pa.array(["the"] * 20_000), np.arange(20_000))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True))
    assert set(drawn) <= set(weights)
    for path, weight in weights.items():
        assert abs(drawn[path] / 20_000 - weight / sum(weights.values())) < 0.02


def test_remembered_lattices_keep_to_their_room(monkeypatch):
    """Long words fill a worker's memory long before there are many; pieces stay the same."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [pa.array([f"{'abcdefghij'[k % 10] * 50}{k} common words"]) for k in range(40)]  # made up for the test
    free = piece_sampling.PieceSampler(model)
    expected = [free.encode(t, np.array([k]))[0].tolist() for k, t in enumerate(texts)]
    monkeypatch.setattr(piece_sampling, "EDGES", 200)
    tight = piece_sampling.PieceSampler(model)
    largest = 0
    for k, text in enumerate(texts):
        assert tight.encode(text, np.array([k]))[0].tolist() == expected[k]
        largest = max(largest, len(tight.memo.values))
    assert largest < 400 < len(free.memo.values)


def test_exact_groups(docs, no_docs, texts):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i, b in bare.items():
        groups.setdefault(b, []).append(i)
    expected = {}
    for b, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {i: (hashlib.sha256(b.encode()).hexdigest(), keep, len(members), i == keep) for i in members}
    found = exact_dedup.exact_groups(docs)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == expected
    # Digests that clash must not join different texts.
    clashing = exact_dedup.exact_groups(docs, digest=F.lit("same"))
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in clashing.collect()} == {i: e[1:3] for i, e in expected.items()}
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({e[1] for e in expected.values()})
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_exact_groups_go_on_with_an_earlier_state(spark, scratch):
    # Made-up texts; digests that clash must not join different ones across runs either.
    first, second, third = [(1, "a b"), (2, "c"), (3, None)], [(4, "a  b "), (5, "d"), (6, "d"), (7, ""), (2, "c")], [(8, "D"), (9, "d"), (10, "ab")]
    for name, digest in (("own", None), ("clashing", F.lit("same"))):
        found = []
        for batch in ("first", "second", "second", "first", "third"):  # results that got lost are made again
            docs = spark.createDataFrame({"first": first, "second": second, "third": third}[batch], "doc_id long, text string")
            groups = exact_dedup.exact_groups(docs, digest=digest, state=f"{scratch}/{name}", batch=batch)
            found.append({r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in groups.collect()})
        assert found[1] == found.pop(2) and found[0] == found.pop(2)
        assert found == [
            {1: (1, 1, True), 2: (2, 1, True), 3: (3, 1, True)},
            {4: (1, 1, False), 5: (5, 2, True), 6: (5, 2, False), 7: (3, 1, False), 2: (2, 1, False)},
            {8: (8, 1, True), 9: (5, 1, False), 10: (1, 1, False)},
        ]


def test_similar_groups(docs, no_docs, texts):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, text in texts.items():
            w = split(text)
            sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
        group = {i: i for i in sets}
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
        found = shingle_join.similar_groups(docs, size, percent)
        assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 4
    assert sorted(r["doc_id"] for r in shingle_join.drop_similar(docs).collect()) == sorted(set(group.values()))
    assert shingle_join.similar_groups(no_docs).count() == 0


def test_similar_texts_go_alone_where_ids_repeat(spark):
    from tests.llm.conftest import prose

    base, clean = prose(1, 100), prose(2, 100)
    # Made-up texts: 2 names a near copy and a clean text, 1 two near copies.
    rows = [(1, base), (1, f"{base} more"), (2, f"{base} again"), (2, clean), (3, f"{clean} too")]
    kept = shingle_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2] and (2, clean) in kept


def test_copies_send_one_set(spark):
    copies = spark.createDataFrame([(i, "one two three four" if i % 4 else f"made up {i}") for i in range(40)], "doc_id long, text string").repartition(5)
    marks = np.full(shingle_join.MARKS // 8, 255, dtype=np.uint8)
    assert shingle_join._node_sets(copies, 3, marks).count() == 11


def test_language_model_counts_and_gains(docs, no_docs, texts):
    training = F.col("doc_id") % 5 != 1
    tokens = {i: [*split(t), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, training).collect()}
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        row = rows[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] < 0
    assert language_model.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0
    assert language_model.score_texts(no_docs, training).count() == 0


def test_vocabulary_grows_with_the_corpus():
    rng = np.random.default_rng(3)
    for n in (10, 3000):
        hashes = np.append(rng.integers(-(2**62), 2**62, n), language_model.END_HASH)
        counts = np.append(rng.integers(1, 50, n), 1)
        classes = np.bincount(hashes % language_model.CLASSES, counts, language_model.CLASSES)
        found = language_model.Vocabulary.of(hashes, counts, classes)
        assert len(found.hashes) == n + 1 and found.counts.sum() == counts.sum()
        vectors, units = found.find(np.append(hashes, 12345))
        assert len(set(vectors[:-1])) == n + 1 and vectors[-1] > n
        assert len(set(units)) > min(n, language_model.OWN_UNITS) and units[n] == 0  # the end


def test_unit_probabilities_sum_to_one_and_follow_the_words():
    ids = np.append(np.arange(40), language_model.END_HASH)
    vocabulary = language_model.Vocabulary.of(ids, np.full(41, 100), np.bincount(ids % language_model.CLASSES, np.full(41, 100), language_model.CLASSES))
    trainer = language_model.Trainer(language_model.Weights.first(vocabulary), vocabulary, 0.1)
    rng = np.random.default_rng(1)
    for _ in range(300):  # each word is followed by the next one
        word = rng.integers(0, 39, 500)
        vector, unit = vocabulary.find(word), vocabulary.find(word + 1)[1]
        trainer.learn(vocabulary.find(np.maximum(word - 1, 0))[0], vector[0], unit)
    n = len(vocabulary.counts)
    at = np.full(n, vocabulary.find(np.array([7]))[0][0])
    chances = np.exp(language_model.unit_logs(trainer.weights, at - 1, at, np.arange(n)))
    assert np.isclose(chances.sum(), 1, atol=1e-4) and chances[vocabulary.find(np.array([8]))[1][0]] > 0.6


def test_swapped_words_of_one_ending_lose(spark):
    # Made-up sentences; the second pair has the same words in each other's places.
    learned = ["salt water boils before supper", "other letter copper matter paper"]
    swapped = ["salt paper boils before matter", "other letter copper supper water"]
    rows = [(k, learned[k % 2]) for k in range(30_000)] + [(-1 - k, t) for k, t in enumerate(swapped)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") >= 0).where("doc_id < 2").collect()}
    assert min(score[0], score[1]) > max(score[-1], score[-2]) + 1


def test_license_findings(spark):
    # Made-up sentences around real license names.
    rows = {
        1: "Released under the MIT License, or Apache License, Version 2.0.",
        2: "cc-by-nc cc by nc 4.0 and CC BY 4.0",
        3: "mit freundlichen Grüßen",
        4: None,
        5: "SPDX-License-Identifier: MPL-2.0 (Mozilla Public License 2.0)",
    }
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    labels = {i: {(f["label"], f["first_word"]) for f in r["findings"]} for i, r in found.items()}
    assert {("mit", 1), ("apache-2", 6)} <= labels[1]
    assert {("cc-by-nc", 0), ("cc-by-nc", 3), ("cc-by", 9)} <= labels[2]
    assert not any(label == "cc-by" and at < 8 for label, at in labels[2])  # lies inside the stronger finding
    assert labels[3] == labels[4] == set() and found[4]["n_words"] == 0
    assert {label for label, _ in labels[5]} == {"mpl-2"}


def spellings(pattern: str) -> list[str]:
    """All texts that a license's name, as a regular expression, stands for."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w)-(\w)\]|\[(\w+)\]|(.)\?", pattern)
    if not part:
        return [pattern]
    choices = part[1].split("|") + [""] * bool(part[2]) if part[1] is not None else part.group(3, 4) if part[3] else part[5] or (part[6], "")
    return [s for c in choices for s in spellings(pattern[: part.start()] + c + pattern[part.end() :])]


def test_every_license_name_alone(spark):
    names = [(label, s) for label, patterns in license_rules.LICENSES.items() for p in patterns for s in sorted(set(spellings(p)))]
    # Made-up sentences around real license names.
    names += [
        ("osl-3", "OSL-3.0"),
        ("afl-3", "AFL-3.0"),
        ("busl-1", "BUSL-1.1"),
        ("odbl-1", "ODbL-1.0"),
        ("ofl-1", "OFL-1.1"),
        ("psf-2", "PSF-2.0"),
        ("cddl-1", "CDDL-1.0"),
        ("0bsd", "0BSD"),
        ("agpl-3", "AGPL-3.0-or-later"),
        ("epl-2", "EPL-2.0"),
    ]
    texts = [(label, f"SPDX-License-Identifier: {name}") for label, name in names]
    texts += [
        ("gpl-3", "GNU General Public License, version 3."),
        ("gpl-3", "This is GPLv3 code"),
        ("gpl-2", "under version 2 of the GNU General Public License"),
        ("gpl-2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
        ("mpl-2", "MPL-2.0"),
        ("cc-by", "Creative Commons Attribution 4.0 International License"),
        ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
        ("apache-2", "http://www.apache.org/licenses/LICENSE-2.0"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    for row in license_scan.scan_licenses(docs).collect():
        label, text = texts[row["doc_id"]]
        assert {label} == {f["label"] for f in row["findings"] if f["priority"] or f["label"] == label}, text


def test_ordinary_sentences_name_no_license(spark):
    # Made-up sentences with words that licenses are named after.
    texts = [
        "The plan is available under the general public health plan.",
        "Bring your driving license. Ruby was already there.",
        "Our license free public domain photos",
        "Published under the open software project of the university",
        "She took her license, python in hand, to the artistic director.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: [f["label"] for f in r["findings"]] for r in license_scan.scan_licenses(docs).collect()} == dict.fromkeys(range(5), [])


def test_license_places_equal_brute_force(spark, docs, texts):
    # Made-up texts full of base phrases, beyond ASCII as well.
    texts = {**texts, 900: "Cc-By-NC under the MIT license\u00a0 apache LICENSE version 2.0, cc by nc by nc cc by nc", 901: "é under the mit license " * 300}
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in license_scan.scan_licenses(df).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").translate(LOWER))
        expected = [(label, i, len(p.split())) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert row["n_words"] == len(words)
        assert sorted((f["label"], f["first_word"], f["n_words"]) for f in row["findings"] if f["priority"] == 0) == sorted(expected)


def test_license_scan_takes_time_in_proportion():
    import time

    took = []
    for n in (10_000, 100_000):
        text, start = "released under the mit license " * n, time.perf_counter()
        assert len(license_scan.findings(text.strip(), {"mit", "license", "under", "the"})) >= n
        took.append(time.perf_counter() - start)
    assert took[1] < 40 * took[0]


def test_quality_learns_and_handles_odd_rows(spark, docs, no_docs):
    from tests.llm.conftest import prose

    # Made-up junk: shouted words with signs.
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! "), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = labelled.where("doc_id % 5 != 0").select("doc_id", "quality")
    scored = quality.score_quality(labelled.select("doc_id", "text"), labels).join(labelled, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum((r["score"] >= 0.5) == bool(r["quality"]) for r in scored) >= 0.95 * len(scored)
    odd = quality.keep_quality(docs, labels, least=0.0)
    assert odd.columns == docs.columns and odd.count() == docs.count()
    assert [r["score"] for r in quality.score_quality(docs, labels.limit(0)).select("score").distinct().collect()] == [0.5]
    assert quality.score_quality(no_docs, labels).count() == 0
