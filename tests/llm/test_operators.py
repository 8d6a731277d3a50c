"""Each operator against a plain version on small rows, with nulls, empty texts, ties and repeats among them."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from thermograph.llm import contamination, licences, mixing, passages, privacy, quality, sharding, simhash, url_rules, warc
from thermograph.llm.automaton import SuffixAutomaton
from thermograph.llm.components import components
from thermograph.llm.words import text_slices

SCHEMA = "doc_id bigint, text string, source string, size string"
WORDS = "the sea warms slowly while old winds carry rain over far dry hills and no one counts the days left here".split()


def made_up(n: int, seed: int, length: int = 40) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length * n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = [made_up(2, i) for i in range(12)]
    rows = [(i, t, f"s{i % 3}", "x") for i, t in enumerate(base)]
    rows += [(20, base[0], "s0", None), (21, base[1] + " end", "s1", None), (22, base[2][:200] + "\n" + base[3], None, None)]
    return rows + [(23, None, "s1", None), (24, "", None, None), (25, " \n\t ", "s2", None), (None, base[4], "s2", None), (20, base[0], "s0", None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_those_between_ascii_spaces():
    rows = ["a bé c\td", "", None, "\n x", "y"]
    [(start, stop, words)] = list(text_slices(pa.array(rows)))
    found = [[bytes(words.data[a:b]) for a, b in zip(words.begin[f:l], words.end[f:l])] for f, l in zip(words.first, words.last)]
    assert (start, stop) == (0, 5) and found == [(t or "").encode().split() for t in rows]
    assert len(set(words.hashes().tolist())) == 5


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr": "allow"}
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/de/", "http://badexample.net/en/", "http://x.org/french", "http://net", "no url", None, "http://net/#a"]
    rows = url_rules.filter_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, rule string"), rules).collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", "net/", "org/fr", None, None, None, "net/"]
    assert [r.verdict for r in rows] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[6].host) == ("a.example.net", "/en/x", "")


def test_licences_need_their_sentences_in_order(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    rows = ["Text.\nLicensed under the Apache License, Version 2.0.\nMore", f"The MIT License\n{grant}\n", f"{grant}\nThe MIT License", "MIT", None, ""]
    found = licences.scan_licences(spark.createDataFrame([(r,) for r in rows], "text string")).collect()
    assert [r.licences for r in found] == [["Apache-2.0"], ["MIT"], [], [], [], []]


APACHE = """Copyright 2024 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
MIT = """MIT License

Copyright (c) 2024 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
BSD = """Copyright (c) 2024, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


@pytest.mark.parametrize("sign", ["", "# ", " * ", "// ", " " * 60])
def test_standard_licence_notices(spark, sign):
    notices = {"Apache-2.0": APACHE, "GPL": GPL, "MIT": MIT, "BSD": BSD}
    rows = [(name, "\n".join(sign + line for line in text.split("\n"))) for name, text in notices.items()]
    rows += [(name, "\n".join(" ".join(part.split()) for part in text.split("\n\n"))) for name, text in notices.items()]
    found = licences.scan_licences(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [r.licences for r in found] == [[r.name] for r in found]


def test_archives_round_trip(spark, scratch):
    long = "<p>é " + "0123456789\r\n\r\n" * 9_000
    pages = [(3, "http://a", long), (1, "http://b", "x" * 100), (2, None, "x" * 100), (4, "http://c", "x" * 99), (5, "u", "x" * 99), (6, "u", None), (7, "u", long), (None, "u", long)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/w")
    rows = {r.page_id: r for r in warc.read_pages(spark, f"{scratch}/w").collect()}
    assert len(rows) == len(pages) and all(r.complete for r in rows.values())
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {p: r.refers_to for p, r in rows.items() if r.record_type == "revisit"} == {2: 1, 7: 3, None: 3}
    assert bytes(rows[3].payload) == long.encode()


def test_a_missing_segment_is_told(spark):
    part = lambda n, **more: ({"warc-record-id": "a" if n == 1 else f"a{n}", "warc-segment-number": str(n), **more}, b"xy")
    records = [part(1), part(3, **{"warc-segment-origin-id": "a", "warc-segment-total-length": "6"})]
    [row] = warc.reassemble(spark.createDataFrame(records, "fields map<string,string>, block binary")).collect()
    assert not row.complete and row.block is None


def test_quality_measurements(spark, docs, texts):
    more = [(30, "a b c a b c a b\n\na b\na b #<\n", None, None), (31, "x y x y x y", None, None), (32, "AA BB", None, None)]
    rows = quality.ledger(docs.union(spark.createDataFrame(more, SCHEMA))).collect()
    for row, (_, text, *_) in zip(rows, texts + more):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
    told = {r.rule: (r.failed, r.failed_alone) for r in quality.ablations(quality.ledger(docs), "web-1").collect()}
    assert told["few_words"] == (3, 3)


def test_fingerprints_and_groups(spark, docs, texts, none):
    def plain(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    long = made_up(20, 99)
    assert [simhash.fingerprint(t) for t in ("A b", long, None)] == [plain("A b"), plain(long), 0]
    rows = simhash.near_duplicates(docs).collect()
    prints = [plain(t) for _, t, *_ in texts]
    assert sorted(r.fingerprint % 2**64 for r in rows) == sorted(prints)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[20] == 0 and group[24] == group[25] == group[23] == 23 and group[None] == 4
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.representatives(docs).where("doc_id in (0, 20, 23, 24, 25)").count() == 2


def test_different_texts_stay_without_ids_of_their_own(spark):
    different = [made_up(2, 200 + i) for i in range(6)]
    rows = [(None, t, "s", None) for t in different[:3]] + [(7, t, "s", None) for t in different[3:5]] + [(8, different[5], "s", None)]
    copies = [(None, different[0], "s", None), (None, different[5], "s", None), (9, different[3], "s", None)]
    frame = spark.createDataFrame(rows + copies, SCHEMA)
    kept = [(r.doc_id, r.text) for r in simhash.representatives(frame).collect()]
    assert sorted(kept, key=str) == sorted([(i, t) for i, t, *_ in rows], key=str)
    bench = spark.createDataFrame([(1, different[0])], "item_id bigint, text string")
    left = {r.text for r in contamination.without_leaks(frame, bench).collect()}
    assert left == set(different[1:])


@pytest.mark.parametrize("block", [2_048, 8])
def test_close_fingerprints_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4))) for c in centres for _ in range(30)})
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    found = {r.node: r.component for r in components(links).collect()}
    group = {v: v for v in values}
    for _ in values:
        group = {v: min(group[w] for w in values if (v ^ w).bit_count() <= 3) for v in values}
    assert {v: found.get(v, v) for v in values} == group


def test_fingerprints_are_filed_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FILED", 10)
    links = simhash.close_links(spark.range(95).select(F.xxhash64("id").alias("fingerprint")))
    assert "hashpartitioning(fingerprint#" in (plan := links._jdf.queryExecution().toString()) and ", 10), REPARTITION_BY_NUM" in plan


def test_shared_keys_are_not_sent_to_every_task(spark):
    links = simhash.close_links(spark.range(95).select(F.xxhash64("id").alias("fingerprint")))
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().toString()


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    links = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(100, 101)], "a bigint, b bigint")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}


def test_shards_are_even_and_keep_equal_texts(spark, docs, none):
    rows = sharding.balanced_shards(docs, 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {5}
    assert len({r.shard for r in rows if r.doc_id in (0, 20)}) == 1
    assert sharding.balanced_shards(none, 4).count() == 0
    same = spark.createDataFrame([(i, "same", None, None) for i in range(10)], SCHEMA)
    assert sorted(Counter(r.shard for r in sharding.balanced_shards(same, 4).collect()).values()) == [2, 2, 3, 3]


def test_propagation_splits_fewer_groups_than_there_are_shards(spark):
    rng = np.random.default_rng(8)
    sizes = [200, *rng.integers(1, 12, 150).tolist()]  # one group is larger than a shard
    rows = [(i, f"text {g}") for i, g in enumerate(g for g, size in enumerate(sizes) for _ in range(size))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    placed = {r.doc_id: (r.shard, r.slot) for r in sharding.balanced_shards(df, 10).collect()}
    assert placed == {r.doc_id: (r.shard, r.slot) for r in sharding.balanced_shards(df.repartition(3), 10).collect()}
    loads = Counter(shard for shard, _ in placed.values())
    assert len(placed) == len(rows) and max(loads.values()) - min(loads.values()) <= 1
    where = {}
    for i, text in rows:
        where.setdefault(text, set()).add(placed[i][0])
    assert sum(len(shards) > 1 for shards in where.values()) < 10


def test_equal_texts_share_a_shard_where_no_text_is_alone(spark):
    twice = spark.createDataFrame([(i, f"text {i % 96}", None, None) for i in range(192)], SCHEMA)
    rows = sharding.balanced_shards(twice, 24).collect()
    assert set(Counter(r.shard for r in rows).values()) == {8}
    assert len({(r.doc_id % 96, r.shard) for r in rows}) == 96


def test_few_groups_are_split():
    for groups, shards in (({2: 500, 3: 77, 40: 3, 1: 5}, 24), ({1000: 1, 7: 9}, 10), ({2: 37}, 24), ({1: 3}, 24)):
        total = sum(n * k for n, k in groups.items())
        quotas = [total // shards + (s < total % shards) for s in range(shards)]
        ranges, split, loads = sharding.dealt(groups, quotas), 0, Counter()
        for size, count in groups.items():
            places = [shard for (end, shard), (begin, _) in zip(ranges[size], [(0, 0), *ranges[size]]) for _ in range(end - begin)]
            loads.update(places)
            split += sum(len(set(places[i * size : (i + 1) * size])) > 1 for i in range(count))
        assert [loads[s] for s in range(shards)] == quotas and split < shards


def test_a_copy_of_a_repetitive_item_is_found(spark):
    refrain = " ".join(["row row row your boat"] * 20)
    verses = " ".join(f"{refrain[:110]} {made_up(1, 300 + i, 4)}" for i in range(3))
    bench = spark.createDataFrame([(1, refrain), (2, verses)], "item_id bigint, text string")
    rows = [(1, f"so they sang {refrain}", None, None), (2, verses, None, None), (3, "row your own boat", None, None)]
    found = {(r.doc_id, r.item_id) for r in contamination.leaks(spark.createDataFrame(rows, SCHEMA), bench).collect()}
    assert {(1, 1), (2, 2)} <= found and 3 not in {d for d, _ in found}


def test_reordered_benchmark_passages_are_found(spark, docs):
    item = "Quick foxes jump over lazy dogs today; nine brave sailors crossed a frozen lake before dawn"
    leaking = [(50, "intro " + item.upper() + " outro", "s", None), (51, "nine brave sailors crossed a frozen lake before dawn and quick foxes jump over lazy dogs today", "s", None), (52, "quick foxes jump over nothing", "s", None)]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "two words")], "item_id bigint, text string")
    both = docs.union(spark.createDataFrame(leaking, SCHEMA))
    rows = contamination.leaks(both, bench).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in rows} == {(50, 1, 1.0, 1), (51, 1, 1.0, 2)}
    assert contamination.without_leaks(both, bench).count() == docs.count() + 1


def test_mix_meets_its_targets(docs, none):
    rows = mixing.curriculum(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5 and own[0].source_size == sum(r.size for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    assert all(0 <= t <= 1 for r in rows for t in r.positions)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and mix.count() == sum(len(r.positions) for r in rows)
    assert mixing.curriculum(none).count() == 0


def test_personal_data_and_revealing_terms(spark):
    # Names and numbers are made up for the test; 4111... is a public test card number.
    rows = [(i, f"Note {made_up(1, i, 12)} mayor Zorblax wrote to z.b+1@mail.example.org. {i} times", None, None) for i in range(4)]
    rows += [(10, "call +1 (202) 555-0143 or 10.0.0.256 10.0.0.255, 4111 1111 1111 1111", None, None), (11, None, None, None), (12, "", None, None)]
    rows += [(20 + i, made_up(1, 50 + i, 15) + " wrote times. mayor Note", None, None) for i in range(9)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in privacy.personal_data(frame).collect()}
    assert found[0] == [("term", "Zorblax"), ("email", "z.b+1@mail.example.org")]
    assert found[10] == [("phone", "+1 (202) 555-0143"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert found[11] == found[12] == found[20] == []
    clean = {r.doc_id: r.text for r in privacy.sanitised(frame).collect()}
    assert clean[10] == "call [phone] or 10.0.0.256 [ip], [card]" and clean[11] is None and "mayor  wrote to [email]" in clean[0]


@pytest.mark.parametrize("copies", [0, 40])
def test_copies_do_not_hide_a_revealing_name(spark, copies):
    # The name and the address are made up for the test.
    named = [f"{made_up(1, 400 + i, 12)} Zorblax z@mail.example.org {i}" for i in range(3)]
    rows = [(i, t, None, None) for i, t in enumerate(named + [made_up(1, 500 + i, 12) for i in range(40)])]
    rows += [(100 + i, named[0], None, None) for i in range(copies)]
    found = privacy.personal_data(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 3 or doc_id >= 100").collect()
    assert len(found) == 3 + copies and all("Zorblax" in [s.value for s in r.spans] for r in found)


def test_revealing_names_are_masked_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    far = made_up(1, 600, 30)
    rows = [f"Kim {far} (Kim) {far} \"Kim\" Wu's {far} kim@mail.example.org {i} {far} Kim" for i in range(3)]
    rows += [f"{made_up(1, 700 + i, 60)} s" for i in range(40)] + [f"{far} {i} s" for i in range(9)]
    clean = privacy.sanitised(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(rows)], SCHEMA))
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert all(texts[i] == f" {far} () {far} \"\"  {far} [email] {i} {far} " for i in range(3))
    assert all(texts[i] == rows[i] for i in range(3, len(rows)))


def test_automaton_knows_the_first_document_of_every_passage():
    rng = np.random.default_rng(3)
    texts = {i: rng.integers(0, 3, 30).tolist() for i in range(8)}
    automaton = SuffixAutomaton()
    for i in (5, 2, 7, 0, 1, 6, 3, 4):
        automaton.add(texts[i], i)
    automaton.finish()
    for n in (1, 3, 5):
        for probe in [*texts.values(), rng.integers(0, 4, 40).tolist()]:
            first = [min((i for i, t in texts.items() if any(t[k : k + n] == probe[j : j + n] for k in range(31 - n))), default=None) for j in range(len(probe) - n + 1)]
            assert automaton.first_documents(probe, n) == first


@pytest.mark.parametrize("common", [16, 0, 10_000])
def test_repeated_passages_are_removed(docs, texts, none, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    rank = lambda i: passages.LAST if i is None else i
    first: dict[tuple, int] = {}
    for i, text, *_ in texts:
        words = (text or "").split()
        for j in range(len(words) - 12):
            key = tuple(words[j : j + 13])
            first[key] = min(rank(i), first.get(key, rank(i)))
    expected = []
    for i, text, *_ in texts:
        words = (text or "").split()
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j : j + 13])] < rank(i) for k in range(j, j + 13)}
        expected.append((rank(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    rows = [(rank(r.doc_id), r.n_words, r.n_removed, r.kept) for r in passages.without_repeats(docs).collect()]
    assert sorted(rows) == sorted(expected)
    assert passages.without_repeats(none).count() == 0
