"""Corpus operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from vexillo.llm import mixing, packing, quality, simhash, substring_dedup, successors, token_counts, url_reputation, warc
from vexillo.llm.loser_tree import merge_runs
from vexillo.llm.passages import runs_and_paragraphs
from vexillo.llm.winnowing import GRAM, WINDOW, winnow

SCHEMA = "doc_id long, text string, source string, kept string, row string"


def words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choice("aeioubcdfgklmnprst") for _ in range(r.randint(2, 9))) for _ in range(n)]


def sentences(r: random.Random, n: int) -> str:
    return " ".join(" ".join(words(r, r.randint(4, 12))).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: prose with exact and near copies, and null, empty, spaces only, symbols, one word, a long one."""
    r = random.Random(5)
    found: dict[int, str | None] = {i: sentences(r, r.randint(8, 25)) for i in range(40)}
    found |= {40 + i: found[i] for i in range(5)}
    found |= {50 + i: found[i].replace(found[i].split()[30], "changed", 1) for i in range(10)}
    found |= {70: None, 71: "", 72: " \t\n\x0b", 73: "x*** y$$$ !!", 74: "word", 75: "É ß 中文\x1c🙂 <|endoftext|> it's", 76: sentences(r, 3000)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts in two sources, one null, with extra columns named like those that operators add."""
    return spark.createDataFrame([(i, t, None if i % 3 else "s", "mine", "r") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, nothing, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    got = dict(token_counts.with_token_counts(docs, path).select("doc_id", "n_tokens").collect())
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert token_counts.with_token_counts(nothing, path).count() == 0


def test_word_measures_and_quality(spark, docs, nothing, texts):
    # Made-up junk, common enough to have a say in the raw corpus.
    junk = [(99 + i, " ".join(f"{w}***" for w in words(random.Random(i), 200)), "s", "", "") for i in range(60)]
    table = docs.unionByName(spark.createDataFrame([*junk, (98, "a b c d\n" * 30, "s", "", "")], SCHEMA))
    got = {r["doc_id"]: r for r in quality.judge_quality(table, docs.where("doc_id < 30")).collect()}
    for i, text in {**texts, 98: "a b c d\n" * 30}.items():
        found = (text or "").replace("\x1c", "_").split()
        runs = Counter(zip(found, found[1:], found[2:]))
        covered = {j + k for j in range(len(found) - 2) if runs[tuple(found[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (len(found), len(covered), len(lines) - len(set(lines)))
    assert not got[99]["kept"] and not got[99]["base_failed"] and got[98]["base_failed"] and not got[70]["kept"]
    assert all(got[i]["kept"] for i in range(40) if got[i]["n_words"] >= 50)
    assert quality.judge_quality(nothing, nothing).count() == 0


def test_urls(spark):
    rules = [url_reputation.Rule("allow", "org"), url_reputation.Rule("block", "a.org", "/x/"), url_reputation.Rule("block", "bad.com", "/p")]
    urls = ["http://W.a.ORG/x/1?q", "https://b.org/x/", "http://aorg/", None, "no scheme", "http://u.net#f"]
    urls += [f"http://bad.com/p{i}" for i in range(60)] + ["http://bad.com/other"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in url_reputation.judge_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(2)] == [
        ("w.a.org", "/x/1", "a.org/x/", "block"), ("b.org", "/x/", "org/", "allow")
    ]
    assert [got[i]["host"] for i in range(2, 6)] == ["aorg", "", "", "u.net"] and got[5]["path"] == ""
    assert got[len(urls) - 1]["rule"] is None and got[len(urls) - 1]["verdict"] == "block"
    assert url_reputation.judge_urls(pages.limit(0), rules).count() == 0


def test_near_duplicates_equal_all_pairs(docs, nothing, texts):
    prints = {i: simhash.simhash(t) & (1 << 64) - 1 for i, t in texts.items()}
    component = {i: i for i in prints}
    for _ in prints:  # smallest id reachable, by repeated relaxation
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == component and got[40] == 0 and got[71] == 70
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [2, 3])
def test_close_fingerprints_connect_everything_within_the_distance(spark, distance):
    r = random.Random(distance)
    prints = [r.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in r.sample(range(64), r.randint(1, distance + 1))) for p in prints for _ in range(3)]
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), "fp", distance).collect()
    near = {(a, b) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert {(a, b) for a, b in found} <= near

    def groups(links):
        root = {p: p for p in signed}
        for _ in range(20):
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(found) == groups(near)


def test_repeated_passages_go_and_other_texts_stay(spark, docs, nothing):
    r = random.Random(8)
    passage, short = " ".join(words(r, 60)), " ".join(words(r, 40))
    hosts = [sentences(r, 12) for _ in range(12)]
    # The passage stands within a line, without a sentence's end; 40 common words are too few to count.
    rows = [(i, f"{h} {passage} {h[::-1]}" if i % 2 else f"{h}\n{short}\t{h[::-1]}") for i, h in enumerate(hosts)]
    repeated = f"{hosts[2]} {hosts[2]}"
    table = spark.createDataFrame([*rows, (50, None), (51, ""), (52, hosts[0]), (60, repeated), (60, repeated), (None, passage)], "doc_id long, text string")
    got = defaultdict(list)
    for row in substring_dedup.remove_repeats(table).collect():
        got[row["doc_id"]].append((row["text"], row["removed_words"]))
    assert got[50] == [(None, 0)] and got[51] == [("", 0)] and got[None] == [(passage, 0)]
    for i, h in enumerate(hosts):
        assert got[i] == [(f"{h} {h[::-1]}", 60) if i % 2 else (rows[i][1], 0)]
    assert got[52] == [("", len(hosts[0].split()))] and got[60] == [("", len(repeated.split()))] * 2
    assert substring_dedup.remove_repeats(nothing).count() == 0
    assert substring_dedup.remove_repeats(docs).columns == [*docs.columns, "removed_words"]


def test_no_long_common_run_of_words_is_left(spark):
    r = random.Random(12)
    pool = [" ".join(words(r, r.randint(50, 150))) for _ in range(60)]
    rows = []
    for i in range(120):  # invented texts pieced together from common passages and words of their own
        parts = [part for p in r.sample(pool, r.randint(1, 4)) for part in (p, *words(r, r.randint(0, 30)))]
        rows.append((i, " ".join(parts)))
    seen: dict[tuple, int] = {}
    for i, text in sorted(substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect()):
        found = text.split()
        for k in range(len(found) - 49):
            assert seen.setdefault(tuple(found[k : k + 50]), i) == i
    assert seen


def test_paragraphs_with_a_changed_word_go(spark):
    r = random.Random(21)
    rows, own = [], []
    for i in range(40):  # invented paragraphs; each second document has the one before it with one word in the middle replaced
        part = words(r, 60) if i % 2 == 0 else [*part[:30], "changed", *part[31:]]
        own.append([sentences(r, 3), sentences(r, 3)])
        rows.append((i, "\n".join([own[i][0], " ".join(part), own[i][1]])))
    got = {row["doc_id"]: row["text"] for row in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == rows[i][1] for i in range(0, 40, 2))
    assert sum(got[i] == "\n".join(own[i]) for i in range(1, 40, 2)) >= 18


def test_every_paragraph_has_bands_that_like_ones_share():
    r = random.Random(23)
    texts = []
    for _ in range(300):  # invented pairs that differ in one word
        part = words(r, 60)
        texts += [" ".join(part), " ".join([*part[:30], "changed", *part[31:]])]
    whole = runs_and_paragraphs(texts)[1]
    bands = whole.bands(substring_dedup.tune_bands(0.8), 3)
    assert whole.text.tolist() == list(range(600)) and (bands[::2] == bands[1::2]).any(axis=1).mean() >= 0.95


def test_an_earlier_part_does_not_hide_a_whole_passage(spark):
    r = random.Random(22)
    rows, whole = [], []
    for i in range(0, 80, 4):  # invented passages of 55 words, of which the first document has 40
        passage = words(r, 55)
        for k, part in enumerate((passage[:40], passage, passage, passage)):
            ends = [" ".join(words(r, 40)) for _ in range(2)]
            rows.append((i + k, " ".join([ends[0], *part, ends[1]])))
            whole.append(rows[-1][1] if k < 2 else " ".join(ends))
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [row["text"] for row in sorted(got, key=lambda row: row["doc_id"])] == whole


def test_words_between_short_repeats_stay(spark):
    """27 common words, 8 different ones and 27 common ones are no passage; 121 with one changed word are."""
    r, rows = random.Random(21), []
    for i in range(0, 60, 2):
        first, second = words(r, 27), words(r, 27)
        rows += [(i + j, " ".join([*words(r, 90), *first, *words(r, 8), *second, *words(r, 90)]), f"row {i + j}", "mine") for j in range(2)]
    first, second = words(r, 60), words(r, 60)
    rows += [(100 + j, " ".join([*words(r, 90), *first, f"changed{j}", *second, *words(r, 90)]), "", "") for j in range(2)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, row string, marks string")).collect()
    assert Counter(tuple(g)[:4] for g in got if g["doc_id"] != 101) == Counter(rows[:-1])
    assert [g["removed_words"] for g in got if g["doc_id"] == 101] == [121]


def test_mix_meets_targets(spark, nothing):
    r = random.Random(2)
    rows = [(i, " ".join(["w"] * r.randint(0, 60)), None if i % 9 == 0 else f"s{i % 4 % 3}") for i in range(3000)]
    table = spark.createDataFrame([*rows, (5000, None, "small"), (5001, "a b", "tiny")], "doc_id long, text string, source string")
    got = mixing.copies_for_targets(table).collect()
    taken, target, largest = Counter(), {}, Counter()
    for row in got:
        taken[row["source"]] += row["copies"] * row["size"]
        target[row["source"]] = row["target"]
        largest[row["source"]] = max(largest[row["source"]], row["size"])
        assert 0 <= row["copies"] <= 3
    assert len(got) == 3002 and all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert target["tiny"] == 6 and sum(target.values()) == pytest.approx(sum(row["size"] for row in got))
    again = mixing.copies_for_targets(table.repartition(5)).collect()
    assert {tuple(row) for row in again} == {tuple(row) for row in got}
    assert mixing.mix_sources(table).count() == sum(row["copies"] for row in got)
    assert mixing.copies_for_targets(nothing).count() == 0


def test_packing_places_everything_once(spark):
    r = random.Random(4)
    sizes = {i: r.choice([0, r.randint(1, 300), r.randint(1, 9000)]) for i in range(500)}
    table = spark.createDataFrame([*sizes.items(), (900, None)], "doc_id long, size long")
    rows = packing.pack(table, table["size"]).collect()
    covered, used, length = defaultdict(list), defaultdict(list), {}
    for row in rows:
        covered[row["doc_id"]].append((row["start"], row["length"]))
        used[row["sequence_id"]].append((row["offset"], row["length"]))
        length[row["sequence_id"]] = row["sequence_length"]
    for parts, whole in [*((covered[i], n) for i, n in sizes.items())]:
        assert sum(n for _, n in parts) == whole and len({s for s, _ in parts}) == len(parts)
    for sequence, parts in used.items():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert length[sequence] == min(n for n in packing.LENGTHS if n >= end)
    assert sum(length.values()) < 1.15 * sum(sizes.values())
    assert packing.pack(table.limit(0), table["size"]).count() == 0


def test_winnowing_keeps_a_hash_of_every_long_common_passage():
    r = random.Random(6)
    for _ in range(30):
        common = "".join(r.choice("abcdefgh ") for _ in range(GRAM + WINDOW - 1))
        a, b = ("".join(r.choice("ijklmnop") for _ in range(r.randint(0, 400))) + common + "z" * r.randint(0, 300) for _ in range(2))
        assert winnow(a).likeness(winnow(b)) > 0 and str(winnow(a)) == str(winnow(a))
    assert str(winnow(None)) == "" and winnow("").likeness(winnow(None)) == 1.0 and winnow("").likeness(winnow("a")) == 0.0


def test_successors(docs, nothing, texts, monkeypatch):
    monkeypatch.setattr(successors, "ROWS_PER_RANGE", 7)
    got = {r["doc_id"]: r for r in successors.fingerprints_with_successors(docs).collect()}
    order = sorted(texts, reverse=True)
    assert len(got) == len(texts)
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + other[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["fingerprint"] == str(winnow(own))
    assert successors.fingerprints_with_successors(nothing).count() == 0


def test_documents_without_a_key_are_fingerprinted(spark):
    table = spark.createDataFrame([(1, "one text"), (None, "another text"), (None, None)], "doc_id long, text string")
    got = successors.fingerprints_with_successors(table).collect()
    assert sorted((r["n_chars"], r["fingerprint"], r["near_next"]) for r in got if r["doc_id"] is None) == [
        (0, "", None), (12, str(winnow("another text")), None)
    ]
    assert len(got) == 3


def test_archives_round_trip(spark, scratch):
    # Invented pages: copies, null and empty payloads, line breaks as in headers, a URL that could break one.
    html = ["<p>é</p>", "same", "same", None, "", "a\r\n\r\nb\r\n\r\n", "same"]
    pages = spark.createDataFrame([(i, f"http://H{i % 2}.org/a b\r\n{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), f"{scratch}/warc")
    index = warc.read_index(spark, f"{scratch}/warc").collect()
    for row in index:
        payload = (html[row["page_id"]] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "") == (html[row["page_id"]] or ""))
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["payload_bytes"], row["refers_to"]) == (len(payload), None if last == row["page_id"] else last)
        assert row["record_type"] == ("response" if last == row["page_id"] else "revisit")
    keys = [(r["url_key"], r["captured_at"]) for r in index]
    assert len(index) == len(html) and keys == sorted(keys)


def test_loser_tree():
    r = random.Random(3)
    for _ in range(200):
        runs = [sorted(r.randint(0, 20) for _ in range(r.randint(0, 6))) for _ in range(r.randint(0, 9))]
        assert list(merge_runs(runs, key=lambda x: x)) == sorted(sum(runs, []))


def test_like_paragraphs_are_linked_even_if_neither_is_the_first_of_its_group():
    """Invented sets of shingles: 20 to 30 numbers, then copies of copies that each lose or gain a few."""
    r = random.Random(4)
    for _ in range(30):
        sets = [frozenset(r.sample(range(1000), r.randint(20, 30))) for _ in range(2)]
        for _ in range(60):
            old = r.choice(sets)
            sets.append(old - set(r.sample(sorted(old), r.randint(0, 3))) | set(r.sample(range(1000), r.randint(0, 3))))
        alike = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
        groups: list = []
        links = [(a, b) for a, own in enumerate(sets) for b in substring_dedup.links_to_groups(a, own, groups, 0.8)]

        def components(pairs: list[tuple[int, int]]) -> list[int]:
            of = list(range(len(sets)))
            for a, b in pairs:
                low, high = sorted((of[a], of[b]))
                of = [low if c == high else c for c in of]
            return of

        assert set(links) <= set(alike)
        assert components(links) == components(alike)
