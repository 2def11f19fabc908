"""The corpus operators against plain Python on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropsignal.llm import (language_id, line_dedup, minhash, mixing, nearest, packing, passages, personal_data, quality,
                            queries, simhash)
from cropsignal.llm.common import draw_texts
from cropsignal.llm.components import components
from cropsignal.llm.semi_markov import SemiMarkovModel
from cropsignal.sources.files import write_table
from tests.llm.rows import GERMAN, clashing, odd_rows, prose, row, table


def texts(rows):
    return [(r[0], r[1] or "") for r in rows]


def test_exact_personal_data_follows_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = np.random.default_rng(3)
    for _ in range(3000):
        text = "".join(rng.choice(["a", ".", "@", "1", "23", "-", " ", "256"], rng.integers(1, 16)))
        found = personal_data.exact_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in re.finditer(patterns["email"], text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in re.finditer(patterns["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_exact_cards_and_phones_follow_the_patterns():
    def plain(text):
        digits = lambda own: re.sub("[^0-9]", "", own)
        checked = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and checked(digits(m[0]))]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
        return cards, phones

    rng, n = np.random.default_rng(4), 0
    for _ in range(4000):
        # Made-up numbers for the test.
        text = "".join(rng.choice(["0", "18", "4111", "11111", "-", " ", "+", "(", ")", ".", "x"], rng.integers(1, 16)))
        found = personal_data.exact_spans(text)
        got = tuple([s[1:] for s in found if s[0] == kind] for kind in ("card", "phone"))
        assert got == plain(text)
        n += len(got[0]) + len(got[1])
    assert n > 100


def test_long_runs_of_zeros():
    zeros = "0" * 6000
    assert personal_data.exact_spans(f"{zeros}.1.1.1") == [("ip", 0, 6006)]
    assert personal_data.exact_spans(f"1.1.{zeros}256.1") == []


def test_words_of_any_length_are_cut_alike():
    cut = lambda text: [text[a:b] for a, b in personal_data.words(text, 0, len(text))]
    for filler in ("x", "x" * 200):
        text = f"/{filler}/(555)555-0199/{filler}"
        assert list(personal_data.words(text, 0, len(text))) == [(len(filler) + 2, len(filler) + 15)]
        assert cut(f"{filler}/10th/ann(at)host.example/") == ["ann(at)host.example"]
    assert cut("((555)") == ["(555)"] and cut("555-0199).") == ["555-0199"] and cut("(12") == ["12"]


def test_personal_data_in_looser_forms(spark):
    # Made-up contact data for the test.
    lines = [f"write to u{i}.x@host{i}.example.com or +1 (555) 555-{1000 + i} from 10.0.{i}.7 card 4111 1111 1111 1111"
             for i in range(60)]
    docs = table(spark, [row(i, t) for i, t in enumerate(lines)])
    model = personal_data.learn(docs)
    exact, added = personal_data.find("ring (555) 555-0199 on 2024-03-01 or u@h.example.org", model)
    assert [s[0] for s in exact] == ["email"]
    assert added == [("phone", 5, 19)]
    assert model.decode([]) == []


def test_addresses_without_a_digit_or_an_at_sign(spark):
    # Made-up addresses for the test.
    names = ["ann.lee", "bo", "carl.x.berg", "dora_m", "eve-k"]
    lines = [f"on 2024-03-01 write to {names[i % 5]}@{'abcdefgh'[i % 8]}host.example.com about it" for i in range(60)]
    model = personal_data.learn(table(spark, [row(i, t) for i, t in enumerate(lines)]))
    for address in ("jane.doe(at)example.com", "jane.doe[at]example.com"):
        assert personal_data.find(f"mail {address}, or meet (at) noon", model) == ([], [("email", 5, 28)])


def test_loose_forms_in_unspaced_text_and_long_lists():
    # Made-up contact data for the test.
    lines = [f"call +1 (555) 555-{1000 + i} or 10.0.{i}.7, {i} of {i + 30}" for i in range(60)]
    model = SemiMarkovModel(personal_data.KINDS, personal_data.span_features, personal_data.MOST_WORDS)
    model.fit(personal_data.examples(lines))
    number, filler = "(555)555-0199", "x" * 90
    for text in (f'{{"a":"{filler}","phone":"{number}","b":[1,2,3]}}', f"{filler},17,{number},{filler}", f"/{filler}/{number}/{filler}"):
        at = text.index(number)
        assert personal_data.find(text, model) == ([], [("phone", at, at + len(number))])
    for before in (*range(20, 26), *range(1015, 1026)):
        text = "12 " * before + "(555) 555-0199" + " 12" * 30
        assert ("phone", 3 * before, 3 * before + 14) in personal_data.find(text, model)[1]


def test_personal_data_of_odd_rows(spark):
    model = SemiMarkovModel(personal_data.KINDS, personal_data.span_features, 6)
    docs = clashing(table(spark, odd_rows()))
    found = personal_data.find_personal_data(docs, model).select("doc_id", "personal.*").collect()
    assert len(found) == len(odd_rows())
    assert all(not r["exact"] and not r["added"] for r in found)
    assert personal_data.learn(docs.limit(0)).decode(["12"]) == []


def test_language_of_held_out_texts(spark):
    rows = [row(i, prose(i, 60), "en") for i in range(40)] + [row(100 + i, prose(i, 60, GERMAN), "de") for i in range(40)]
    docs = table(spark, rows).withColumn("kept", language_id.held_out(F.col("doc_id")))
    learned = language_id.learn(docs.where("not kept"))
    found = language_id.identify(docs.where("kept"), learned).collect()
    assert {r["doc_id"] for r in found} == {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1}
    assert np.mean([r["language"]["lang"] == r["lang"] for r in found]) > 0.95


def test_language_of_odd_rows(spark):
    docs = clashing(table(spark, odd_rows()))
    found = {r["doc_id"]: r["language"] for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert all(found[i]["lang"] == "und" and found[i]["score"] == 0 for i in (1, 2, 3, 9, 12))
    assert found[11]["lang"] == "de" and all(0 <= v["score"] <= 1 for v in found.values())
    assert language_id.learn(docs.limit(0)) == {}


def test_texts_without_a_letter_have_no_language(spark):
    learned = language_id.learn(table(spark, [row(i, prose(i, 50)) for i in range(20)]))
    signs = ["²", "½ ①", "Ⅷ", "12 ٣", "_", "…"]
    found = language_id.identify(table(spark, [row(i, t) for i, t in enumerate([*signs, "ª", "x²"])]), learned).orderBy("doc_id").collect()
    assert [r["language"]["lang"] for r in found] == ["und"] * len(signs) + ["en"] * 2


def test_copies_fill_no_sample(spark):
    rows = [row(i, "the same old text") for i in range(500)] + [row(500 + i, f"text {i}", "de" if i % 2 else "en") for i in range(60)]
    drawn = Counter(r["group"] for r in draw_texts(table(spark, rows), 20, F.col("lang")).distinct().collect())
    assert drawn == {"en": 20, "de": 20}
    assert draw_texts(table(spark, rows).limit(0), 20).count() == 0


def test_targets_are_shared_until_none_is_above_its_bound():
    sizes = [("a", 10), ("b", 1000), ("c", 1000), (None, 0)]
    got = mixing.source_targets(sizes, [5, 2, 1, 5], 1.5, 2)
    assert got == pytest.approx([20, 1996.6667, 998.3333, 0], abs=1e-3)


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [row(i, prose(i, 5 + i % 90), source=["a", "b", "c", None][i % 4]) for i in range(1200)]
    docs = clashing(table(spark, rows))
    found = mixing.mix(docs).collect()
    assert found and sorted(found) == sorted(mixing.mix(docs.repartition(3)).collect())
    taken, target = Counter(), {}
    for r in found:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert all(abs(taken[s] - t) <= 95 for s, t in target.items())
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)


def test_mix_of_odd_rows(spark):
    docs = table(spark, odd_rows())
    found = {r["doc_id"]: r for r in mixing.mix(docs).collect()}
    assert found[1]["size"] == 0 and found[1]["copies"] == 0 and found[8]["size"] == 1
    assert mixing.repeat_by_mix(docs.limit(0)).count() == 0


def plain_simhash(text: str) -> int:
    import xxhash

    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_full_comparison(spark):
    base = prose(1, 300).split()
    near = [" ".join(base[:i] + ["edit"] + base[i:]) for i in range(0, 300, 4)]
    rows = odd_rows() + [row(100 + i, t) for i, t in enumerate(near)] + [row(300 + i, prose(i, 12)) for i in range(60)]
    prints = np.array([plain_simhash(t) for _, t in texts(rows)], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    label = np.array([r[0] for r in rows])
    while (lower := np.where(linked, label[None, :], 1 << 40).min(1)).tolist() != label.tolist():
        label = lower
    found = simhash.near_duplicates(clashing(table(spark, rows))).collect()
    want = Counter(zip([r[0] for r in rows], prints.view(np.int64).tolist(), label.tolist()))
    assert Counter(map(tuple, found)) == want
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    kept = simhash.one_of_each(table(spark, rows[13:]))
    assert {r["doc_id"] for r in kept.collect()} == {k for k in label[13:].tolist() if k in {r[0] for r in rows[13:]}}


def test_one_row_stays_of_each_group(spark):
    one, two, three, four = (prose(i, 80) for i in range(4))
    rows = [row(None, one), row(None, two), row(None, two), row(3, three), row(3, three), row(3, four), row(5, four), row(None, four)]
    kept = simhash.one_of_each(clashing(table(spark, rows)))
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(None, one), (None, two), (3, three), (3, four)])


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001), (1001, 1000), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert all(found.get(i, 0) == 0 for i in range(201)) and found[1001] == 1000


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((900, 16)).astype(np.float32)
    data[17] = data[40]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] + [1.0] * 15), (2060, [None] + [1.0] * 15), (2080, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).toPandas()
    exact = data.astype(np.float64) @ data.astype(np.float64).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], exact[query, own["vec_id"]], rtol=1e-12)
        hits += len(set(own["vec_id"]) & set(np.argsort(-exact[query])[:20]))
    assert found["query_id"].nunique() == 45 and hits / (45 * 20) >= 0.9
    few = nearest.nearest_neighbours(vectors.where("vec_id < 4 or vec_id >= 2000"), F.col("vec_id") % 20 == 0)
    assert sorted(r["vec_id"] for r in few.collect()) == [1, 2, 3]
    assert nearest.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_repeated_lines_go_and_one_copy_stays(spark):
    rows = [row(1, "a\nb\nc\nd"), row(2, "x\nb\nc\nd\ny"), row(3, "b\nc\nz"), row(4, "q\nq\nq\nq\nq"), row(5, "a\nb\nc\nd")]
    docs = clashing(table(spark, rows + [row(6, None), row(7, ""), row(8, "a\nb")]))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {
        1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc\nz", 4: "q", 5: "", 6: None, 7: "", 8: "a\nb"}
    assert line_dedup.drop_repeated_lines(table(spark, odd_rows())).count() == len(odd_rows())
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_left_equal_those_of_a_plain_search(spark):
    rng = np.random.default_rng(6)
    made = [["".join(rng.choice(list("abc"), 1)) for _ in range(rng.integers(0, 12))] for _ in range(60)]
    rows = [row(i, "\n".join(lines)) for i, lines in enumerate(made)] + [row(90, None), row(91, "\n".join(str(i) for i in range(20_000)))]
    rows.append(row(92, rows[-1][1] + "\nend"))
    seen, want = set(), []
    for doc_id, text, *_ in rows:
        lines, covered = text.split("\n") if text is not None else [], set()
        for i in range(len(lines) - 2):
            covered.update(range(i, i + 3) if tuple(lines[i:i + 3]) in seen else ())
            seen.add(tuple(lines[i:i + 3]))
        want.append((doc_id, None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in covered), len(covered)))
    found = line_dedup.drop_repeated_lines(table(spark, rows), removed="gone").select("doc_id", "text", "gone")
    assert sorted(map(tuple, found.collect())) == want


def test_packing_gives_back_every_id(spark):
    from tokenizers import Tokenizer

    rows = odd_rows() + [row(100 + i, prose(i, 300)) for i in range(40)] + [row(99, "a  b \n c\x1c <|endoftext|> d ")]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(clashing(table(spark, rows)).repartition(5)).toPandas()
    want = Counter()
    for doc, text in texts(rows):
        want[doc, tuple(own.encode(text, add_special_tokens=False).ids + [1])] += 1
    got = Counter()
    for doc, pieces in found.sort_values(["doc_id", "start"]).groupby("doc_id"):
        copies = sum(n for (d, _), n in want.items() if d == doc)
        assert pieces["length"].sum() == copies * pieces["doc_tokens"].iloc[0]
        if copies == 1:
            got[doc, tuple(np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist())] += 1
    assert got == Counter({k: n for k, n in want.items() if n == 1})
    assert all(zlib.crc32(i) == c for i, c in zip(found["ids"], found["ids_crc32"]))
    sequences = found.sort_values("offset").groupby("sequence_id")
    assert all((s["offset"] == s["length"].cumsum() - s["length"]).all() for _, s in sequences)
    assert sorted(sequences["length"].sum())[1:] == [2048] * (sequences.ngroups - 1)
    assert packing.pack(table(spark, [])).count() == 0


def test_quality_of_held_out_texts(spark):
    good = [row(i, prose(i, 80), source="x") for i in range(150)]
    bad = [row(500 + i, prose(i, 80).upper().replace(" ", " ### "), source="y") for i in range(150)]
    docs = table(spark, good + bad).withColumn("good", F.col("doc_id") < 500)
    model = quality.learn(docs.where("doc_id % 3 != 0"))
    judged = quality.judge(quality.score(docs.where("doc_id % 3 = 0"), model), "source", "lang").collect()
    assert all(r["quality"]["keep"] == r["good"] for r in judged)
    rates = {r["source"]: r["quality"]["path"] for r in judged}
    assert rates["x"] > 0.6 > 0.4 > rates["y"]


def test_quality_of_odd_rows(spark):
    docs = table(spark, odd_rows())
    empty = quality.learn(docs.withColumn("good", F.lit(None).cast("boolean")))
    judged = quality.judge(quality.score(docs, empty), "source", "lang").collect()
    assert len(judged) == len(odd_rows()) and all(0 <= r["quality"]["good"] <= 1 for r in judged)
    assert quality.judge(quality.score(docs.limit(0), empty), "source", "lang").count() == 0


def test_site_records_equal_plain_sums(spark):
    rng = np.random.default_rng(5)
    sizes = {("a", "x"): 200, ("a", "y"): 3, ("b", "x"): 60, ("b", None): 1, (None, "x"): 40}
    odds = {site: rng.normal(i - 2, 1, n) for i, (site, n) in enumerate(sizes.items())}
    rows = [(*site, float(x)) for site, own in odds.items() for x in own]
    found = quality.site_records(spark.createDataFrame(rows, "host string, path string, log_odds double")).collect()

    def rates(groups, wholes, towards):
        inside = sum(((g - g.mean()) ** 2).sum() for g in groups) / sum(len(g) - 1 for g in groups)
        apart = sum(len(g) * (g.mean() - w.mean()) ** 2 for g, w in zip(groups, wholes))
        free = [1 - len(g) / len(w) for g, w in zip(groups, wholes)]
        between = max(0, apart - sum(free) * inside) / sum(len(g) * f for g, f in zip(groups, free))
        own = [len(g) * between / (len(g) * between + inside) for g in groups]
        return [min((len(g) + 1) / (len(g) + 2), max(1 / (len(g) + 2), t + o * (g.mean() - t))) for g, o, t in zip(groups, own, towards)]

    good = {site: 1 / (1 + np.exp(-x)) for site, x in odds.items()}
    every = np.concatenate(list(good.values()))
    prior = (every.sum() + 1) / (len(every) + 2)
    hosts = {h: np.concatenate([g for (host, _), g in good.items() if host == h]) for h in ("a", "b", None)}
    host = dict(zip(hosts, rates(list(hosts.values()), [every] * 3, [prior] * 3)))
    path = dict(zip(good, rates(list(good.values()), [hosts[h] for h, _ in good], [host[h] for h, _ in good])))
    assert len(found) == len(sizes)
    for r in found:
        assert np.allclose([r["prior"], r["host_rate"], r["path_rate"]], [prior, host[r["host"]], path[r["host"], r["path"]]])


def test_fingerprints_tell_likeness():
    rng = np.random.default_rng(1)
    for share in (0.0, 0.3, 0.8, 1.0):
        words = [f"w{i}" for i in rng.integers(0, 10**9, 2000)]
        other = words[:int(2000 * share)] + [f"v{i}" for i in range(2000 - int(2000 * share))]
        one, two = (set(minhash.shingles(" ".join(w)).tolist()) for w in (words, other))
        exact = len(one & two) / len(one | two)
        near = minhash.likeness(*(minhash.sketch(minhash.signature(" ".join(w))) for w in (words, other)))
        assert abs(near - exact) < 0.15


@pytest.mark.parametrize("keys", ["odd", "one", "none"])
def test_fingerprints_of_edited_texts(spark, keys):
    rows = {"odd": [r for i, r in enumerate(odd_rows()) if i != 11], "one": [row(5, "ab cd")], "none": []}[keys]
    found = {r["doc_id"]: r for r in minhash.fingerprints(clashing(table(spark, rows))).collect()}
    ordered = sorted(texts(rows), reverse=True)
    assert len(found) == len(rows)
    for i, (doc, text) in enumerate(ordered):
        after, half = ordered[(i + 1) % len(ordered)][1], len(text) // 2
        assert found[doc]["edited"] == text[:len(text) - half] + after[:half] and found[doc]["n_chars"] == len(text)
    if keys == "odd":
        assert found[5]["fingerprint"] == found[6]["fingerprint"] and found[6]["near_next"] == 1


def test_repeated_passages_equal_a_full_comparison(spark):
    shared = prose(77, 70)
    rows = [r for i, r in enumerate(odd_rows()) if i != 11]
    rows += [row(20 + i, f"{prose(i, 30)} {shared} {prose(50 + i, 20)}") for i in range(6)]
    rows += [row(40, shared), row(41, " ".join(shared.split()[:49])), row(42, " ".join(shared.split()[5:55]))]
    seen, want = {}, {}
    for doc, text in sorted(texts(rows)):
        words = text.encode().split()
        covered = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), doc) < doc:
                covered |= set(range(i, i + 50))
        left = b" ".join(w for i, w in enumerate(words) if i not in covered)
        want[doc] = (len(words), len(covered), hashlib.sha256(left).digest())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["digest"]) if r["kept"] is None
                         else hashlib.sha256(r["kept"].encode()).digest())
           for r in passages.remove_repeated(clashing(table(spark, rows))).collect()}
    assert got == want
    assert passages.remove_repeated(table(spark, [])).count() == 0


def test_similar_texts_equal_a_full_comparison(spark):
    base = prose(3, 200).split()
    edited = [" ".join(base[:i] + ["edit"] + base[i + 1:-(5 * k) or None]) for k, i in enumerate(range(10, 190, 20))]
    rows = odd_rows() + [row(100 + i, t) for i, t in enumerate(edited)] + [row(200, edited[0])]
    first = {}
    for doc, text in sorted(texts(rows)):
        if text.split():
            first.setdefault(text, doc)
    cut = {doc: set(minhash.shingles(text).tolist()) for text, doc in first.items()}
    want = {(a, b) for a in cut for b in cut if a != b and len(cut[a] & cut[b]) >= 0.8 * len(cut[a] | cut[b])}
    found = minhash.similar_texts(clashing(table(spark, rows)), F.col("doc_id") % 2 == 0).collect()
    assert want and {(r["query_id"], r["doc_id"]) for r in found} == {p for p in want if p[0] % 2 == 0}
    assert minhash.similar_texts(table(spark, []), F.lit(True)).count() == 0


def test_every_document_has_the_representative_of_its_text(spark, scratch_dir):
    base = prose(3, 200)
    rows = [row(7, base), row(50, base), row(60, base + " end"), row(61, base + " end"), row(8, prose(4, 90)), row(9, prose(4, 90)),
            row(10, "a"), row(11, None), row(12, " ")]
    write_table(table(spark, rows), f"{scratch_dir}/documents.parquet")
    found = queries.similar_documents(spark, scratch_dir).collect()
    assert [(r["query_id"], r["doc_id"], r["representative"]) for r in found if r["query_id"] is not None] == [(7, 60, 60)]
    assert Counter((r["doc_id"], r["representative"]) for r in found if r["query_id"] is None) == Counter(
        [(7, 7), (50, 7), (60, 60), (61, 60), (8, 8), (9, 8), (10, 10), (11, None), (12, None)])
