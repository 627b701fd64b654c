"""Training-data operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylake.llm import (chat, decontamination, katz, mixing, near_duplicates, quality, queries, repeats, revisits,
                         sharding, token_counts)
from paylake.llm.components import connected_components
from paylake.llm.suffixes import suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANKLESS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    """Invented text of n words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("aeioulmnrstéß") for _ in range(chance.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, quotes, odd texts, repeated rows, and extra columns with clashing names."""
    long, quote = prose(1, 400), prose(2, 40)
    near = long.split()
    near[200] = "changed"
    texts = [long, re.sub("[a-z]", lambda m: m[0].upper(), long), " ".join(near), prose(3, 300) + " " + quote, quote, prose(4, 80), "", None, "  \n ",
             "one", "ha " * 300, prose(5, 12) + "\n" + prose(5, 12), "# *$%", prose(6, 9000), long]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, i, "x") for i, t in enumerate(texts)] + [(None, prose(7, 60), "s1", 0, None)]
    folder_rows = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, source string, row long, key string")
    return folder_rows.coalesce(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def lower(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_every_operator_takes_an_empty_table(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.measure_quality(empty), quality.keep_good(empty), mixing.mix_sources(empty), mixing.take_mix(empty),
                   sharding.shuffle_into_shards(empty), decontamination.find_contamination(empty, items),
                   near_duplicates.near_duplicate_classes(empty), repeats.remove_repeats(empty),
                   katz.score_texts(empty, katz.train(empty))):
        assert result.count() == 0


def test_contamination_equals_a_search_of_every_window(spark, docs):
    items = [(1, prose(2, 40)), (2, prose(4, 80)[:200]), (3, "ONE"), (4, None), (5, "..."), (6, prose(1, 400))]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    texts = Counter()
    for row in docs.collect():
        words, hit, quoted = lower(row.text), set(), set()
        for item, text in items:
            theirs = lower(text)
            size = min(13, len(theirs))
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    quoted.add(str(item))
        texts[row.doc_id, len(words), len(hit), tuple(sorted(quoted))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == texts


def test_near_duplicates_share_a_class(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).where("doc_id is not null").collect()}
    groups = Counter(r.class_id for r in found.values())
    assert {i for i, r in found.items() if r.class_id == 0} == {0, 1, 2, 14}
    assert found[6].class_id == found[7].class_id == found[8].class_id
    assert groups[0] == 4 and len(groups) == len(found) - 3 - 3  # texts without words: "", null, blanks and signs
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns


def test_near_duplicate_classes_equal_a_comparison_of_all_pairs(spark):
    """Sixty invented variants of one text, many of them just within or just beyond the limit of each other."""
    chance, base, texts = random.Random(8), prose(8, 300).split(), []
    for i in range(60):
        words = list(base)
        for place in chance.sample(range(300), 3 + i % 4):
            words[place] = f"w{i}x{place}"
        texts.append(" ".join(words))
    bags = [Counter(zip(*(lower(t)[k:] for k in range(5)))) for t in texts]
    label = list(range(60))
    for i in range(60):
        for j in range(i):
            if 10 * (bags[i] & bags[j]).total() >= 8 * (bags[i] | bags[j]).total():
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < 60
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.class_id for r in found.orderBy("doc_id").collect()] == label


def test_components_of_chains_stars_and_random_links(spark):
    chance = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(99, i) for i in range(50, 60)]
    links += [tuple(chance.sample(range(100, 160), 2)) for _ in range(35)]
    label = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = {n: low if x == high else x for n, x in label.items()}
    table = spark.createDataFrame(links, "x long, y long").coalesce(1)
    at_once = connected_components(table)
    assert {r.node: r.label for r in at_once.collect()} == label
    first, second = (spark.createDataFrame(links[k::2], "x long, y long").coalesce(1) for k in (0, 1))
    assert {r.node: r.label for r in connected_components(second, connected_components(first)).collect()} == label


def test_small_tables_of_components_stay_in_few_parts(spark):
    """However many parts shuffles have, as the tasks of every round take the driver's memory."""
    changed = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    former = {k: spark.conf.get(k) for k in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(0, 600, 2)], "x long, y long"))
        assert found.count() == 600 and found.rdd.getNumPartitions() <= 16
    finally:
        for key, value in former.items():
            spark.conf.set(key, value)


def test_only_likely_pairs_of_a_bucket_meet(spark):
    """Invented variants of one text share most words, but only two of them enough to be near duplicates."""
    texts = []
    for i in range(80):
        words = prose(8, 300).split()
        words[i % 20:300:24] = [f"w{i}x{k}" for k in range(len(words[i % 20:300:24]))]
        texts.append(" ".join(words))
    texts.append(texts[7] + " end")
    rows = [(i, len(t.split()) - 4, i, t) for i, t in enumerate(texts)]
    bags = near_duplicates._with_elements(spark.createDataFrame(rows, "row long, runs long, label long, text string"))
    assert [tuple(r) for r in near_duplicates._between_classes(bags).collect()] == [(7, 80)]


def test_variants_of_one_text_meet_few_others(spark):
    """However many invented variants there are, each meets a few texts in their midst, not two others in every bucket."""
    chance, base, texts = random.Random(5), prose(5, 300).split(), []
    for i in range(240):
        words = list(base)
        for place in chance.sample(range(300), 1 + i % 6):
            words[place] = f"w{i}x{place}"
        texts.append(" ".join(words))
    docs = near_duplicates._rows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), "doc_id", "text")
    buckets = near_duplicates._buckets(near_duplicates._sign(docs))
    assert buckets.select("row").distinct().count() == 240
    assert near_duplicates._with_leaders(buckets).count() <= 5 * 240


def test_signatures_estimate_weighted_overlap():
    runs, slots = np.arange(1, 301, dtype=np.uint64), []
    weights = np.array([np.where(np.arange(300) < 200, 4, 1), np.where(np.arange(300) < 200, 2, 3)])
    for repeat in range(20):
        run = np.tile(runs + np.uint64(1000 * repeat), 2)
        a, b = near_duplicates.signatures(2, np.repeat([0, 1], 300), run, weights.ravel())
        slots.append((a == b).mean())
    expected = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs(np.mean(slots) - expected) < 0.04


def test_suffix_arrays_equal_sorting():
    chance = np.random.default_rng(1)
    for n in range(1, 120):
        text = np.tile(chance.integers(97, 97 + 1 + n % 4, n).astype(np.uint8), 1 + n % 3)
        data = text.tobytes()
        assert suffix_array(text, len(data)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("stretches", [2_000, 0])
def test_repeats_equal_a_search_of_every_string(docs, monkeypatch, stretches):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", stretches)
    rows = [(r.text or "").encode() for r in docs.collect()]
    times = Counter(t[i:i + 200] for t in rows for i in range(len(t) - 199))
    wanted = Counter()
    for text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if times[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        wanted[len(text), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter((r.n_bytes, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()) == wanted


def test_repeats_are_found_when_their_places_are_too_many_to_broadcast(docs, monkeypatch):
    found = Counter((r.n_bytes, r.kept_sha256) for r in repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(repeats, "BROADCAST_ROWS", 1)
    assert Counter((r.n_bytes, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()) == found


def test_texts_are_not_shuffled_for_few_repeats(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mix_meets_its_targets_and_repeats(docs):
    found = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert sorted(map(str, found.values.tolist())) == sorted(map(str, again.values.tolist()))
    assert (found.taken <= 2 * found["size"]).all()
    taken = found.groupby(["source_size", "target"]).taken.sum()
    assert all(target - 3 <= words <= target for (_, target), words in taken.items())
    assert sum(t for _, t in taken.index) == pytest.approx(1.5 * found["size"].sum())


def test_the_mix_holds_what_every_source_may_give(spark):
    """Targets by plain Python, and the words that the mixed rows hold, one very long document included."""
    sizes = {"a": [10, 20, 3000], "b": [5] * 40, "c": [0, 7], None: [100, 50]}
    rows = [(i, s, " \n".join(f"w{i}x{k}" for k in range(n)) + " ", "x") for i, (s, n) in
            enumerate((s, n) for s, numbers in sizes.items() for n in numbers)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string").repartition(3)
    total, weights = {s: sum(n) for s, n in sizes.items()}, dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    target, open_ = {}, set(sizes)
    while True:
        level = (1.5 * sum(total.values()) - sum(target.values())) / (sum(weights[s] for s in open_) or 1)
        if not (full := {s for s in open_ if level * weights[s] > 2 * total[s]}):
            break
        target |= {s: 2 * total[s] for s in full}
        open_ -= full
    target |= {s: level * weights[s] for s in open_}
    mixed, whole = mixing.take_mix(docs).collect(), {r[0]: r[2] for r in rows}
    words = Counter()
    for r in mixed:
        assert r.text and whole[r.doc_id].startswith(r.text) and r.size == "x"
        words[r.doc_id] += len(r.text.split())
    reported = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.taken for r in reported if r.taken} == words
    for source in sizes:
        ids = {r[0] for r in rows if r[1] == source}
        assert target[source] - 1 - len(ids) <= sum(words[i] for i in ids) <= target[source] + 1e-6
        assert {round(r.target, 6) for r in reported if r.doc_id in ids} == {round(target[source], 6)}


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shuffle_into_shards(docs, shards=4, bucket_bytes=200).collect()
    assert sorted((r.slot, r.shard) for r in rows) == [(i // 4, i % 4) for i in range(docs.count())]
    assert Counter(r.text for r in rows) == Counter(r.text for r in docs.collect())


def test_document_shards_are_stored_whole(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "new_run_folder", lambda spark, job: f"{tmp_path}/shards")
    found = queries.document_shards(spark, str(tmp_path)).collect()
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(map(str, stored.select(docs.columns).collect())) == Counter(map(str, docs.collect()))
    assert Counter((r.doc_id, r.size, r.text_crc32, r.shard) for r in found) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()), r.shard) for r in stored.collect())


def test_quality_counts_and_bands(docs):
    for r in quality.measure_quality(docs).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        words = BLANKLESS.findall(r.text or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {0, 2, 5, 13} <= kept and not kept & {6, 7, 8, 9, 10, 12}


def test_a_bad_end_fails_like_a_bad_beginning(spark):
    """Noise made up for the test, a little shorter than a chunk, before and after invented text of two chunks."""
    noise = "".join(random.Random(9).choices([chr(c) for c in range(33, 127)], k=4000))
    text = prose(9, 1400).encode()[:8192].decode(errors="ignore")
    rows = [(0, text), (1, f"{noise} {text}"), (2, f"{text} {noise}")]
    found = quality.measure_quality(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True, False, False]
    assert all(r.min_chunk_ratio < quality.CHUNK_BAND[0] < r.ratio for r in found[1:])


def test_chat_round_trip_with_attachments(spark):
    # Invented turns that hold control strings.
    texts = ["<|end|>", "a<\\|b", "[INST]</s>\\", None, "<", "|start|>$1"]
    parts = [[("text", t, None, None), ("image", None, f"img{i}", 2), ("other", "x", None, None)] for i, t in enumerate(texts)]
    rows = [(1, i, "assistant" if i % 2 else "user", p) for i, p in enumerate(parts)] + [(2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, "
                                        "parts array<struct<kind: string, text: string, reference: string, units: int>>")
    made = chat.format_conversations(turns)
    got = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), "attachments", "attached_tokens",
                      chat.read_loss(F.col("formatted"), F.col("loss")).alias("learnt")).orderBy("conv_id").collect()
    assert [t.text for t in got[0].turns] == [(t or "") + "<|image|>" for t in texts]
    assert got[0].learnt == [(t or "") + "<|image|>" for t in texts[1::2]]
    assert [a.reference for a in got[0].attachments] == [f"img{i}" for i in range(6)] and got[0].attached_tokens == 6 * 512
    assert [tuple(t) for t in got[1].turns] == [("", "")] and got[1].learnt == []


def test_revisits_find_the_latest_earlier_response(spark):
    def record(name, url, day, status, tag, body=None):
        return (name, url, f"2024-01-{day:02d} 00:00:00", status, [("ETag", tag), ("Content-Length", str(day))], body)

    rows = [record("a", "http://www.x.org/p/", 1, 200, "1", "old"), record("b", "https://x.org/p", 3, 200, "2", "new"),
            record("r1", "http://x.org/p#top", 2, 304, "W/1"), record("r2", "http://x.org/p?utm_source=q", 5, 304, "2"),
            record("r3", "http://x.org/p", 6, 304, "3"), record("r4", "http://x.org/q", 6, 304, "3"),
            record("r5", "http://x.org/p", 1, 304, "1"), record("r6", None, 6, 304, "3")]
    table = spark.createDataFrame(rows, f"record_id string, url string, captured_at string, status int, "
                                        f"headers {revisits.HEADERS}, body string")
    found = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("captured_at", F.to_timestamp("captured_at"))).collect()}
    assert {k: (r.original_id, r.state, r.body) for k, r in found.items()} == {
        "r1": ("a", "resolved", "old"), "r2": ("b", "resolved", "new"),
        "r3": ("b", "changed", None), "r4": (None, "missing", None), "r5": (None, "missing", None), "r6": (None, "missing", None)}
    assert {h.name: h.value for h in found["r2"].headers} == {"ETag": "2", "Content-Length": "3"}


def test_repeated_records_give_one_row_each(spark):
    headers = [("ETag", "1")]
    rows = [("a", "http://x.org", 1, 200, headers, "old")] * 3 + [("r", "http://x.org", 2, 304, headers, None)] * 2
    rows += [(None, "http://x.org", 3, 304, headers, None)] * 2
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], f"record_id string, url string, at int, status int, "
                                                              f"headers {revisits.HEADERS}, body string, row int, page string")
    table = table.withColumn("captured_at", F.timestamp_seconds("at"))
    found = revisits.resolve_revisits(table)
    assert Counter((r.record_id, r.original_id, r.body) for r in found.collect()) == {("r", "a", "old"): 2, (None, "a", "old"): 2}
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models

    scores = {"▁": -2.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -3.0, "ba": -2.0, "aba": -3.0, "▁▁": -4.0}
    theirs = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], unk_id=0, byte_fallback=False))
    counter = token_counts.Counter(token_counts.Vocabulary(scores, False))
    chance = random.Random(3)
    for _ in range(500):
        text = "".join(chance.choice("aab b") for _ in range(chance.randint(1, 12)))
        assert counter.count(text) == len(theirs.encode("▁" + text.replace(" ", "▁")).ids)
    assert counter.count("") == 0


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc"])
@pytest.mark.parametrize("kind", ["bytes", "unknown", "no blank"])
def test_token_counts_follow_the_rules_of_the_model_file(spark, tmp_path, kind, rules):
    """A vocabulary written down for the test, with and without bytes for unknown characters."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format_

    chance, model = random.Random(6), format_.ModelProto()
    model.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = rules != "identity"
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, kind == "bytes"
    model.trainer_spec.unk_id, model.trainer_spec.bos_id, model.trainer_spec.eos_id = 0, 1, 2
    del model.pieces[:]
    for piece, type_ in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=piece, score=0.0, type=type_)
    for i in range(256 if kind == "bytes" else 0):
        model.pieces.add(piece=f"<0x{i:02X}>", score=0.0, type=6)
    known = {"".join(chance.choices("abcé", k=n)) for n in (1, 2, 2, 3, 3, 4) for _ in range(9)} | {"a", "b"}
    for piece in sorted(known | {f"▁{p}" for p in known if len(p) < 3} | ({"▁"} if kind != "no blank" else set())):
        model.pieces.add(piece=piece, score=-chance.uniform(2, 9), type=1)
    path = tmp_path / "pieces.model"
    path.write_bytes(model.SerializeToString())

    texts = ["".join(chance.choices("aaabbbccé  中国人ｂﬁ\n", k=chance.randint(1, 40))) for _ in range(300)]
    texts += ["", " ", "a中国人b", "中 国", None, texts[0]]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_chars string")
    found = token_counts.count_tokens(rows, str(path)).collect()
    assert {r.doc_id: (r.n_chars, r.n_tokens) for r in found} == {
        i: (len(t or ""), len(tokenizer.encode(t or ""))) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(rows.limit(0), str(path)).count() == 0


def test_katz_shares_add_up_to_one(spark):
    texts = ["a b a b a c", "a b b", "c a b", "d e f g"]
    model = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = ["a", "b", "c", "d", "e", "f", "g"]
    asked = [(f"{w}",) for w in [*words, "zz", ""]] + [(f"a {w}",) for w in [*words, "zz"]] + [("a",)]
    scores = [r.score for r in katz.score_texts(spark.createDataFrame([(i, *t) for i, t in enumerate(asked)], "doc_id int, text string"),
                                                model).orderBy("doc_id").collect()]
    assert model.tokens == 20 and model.vocabulary == 8 and all(math.isfinite(s) and s < 0 for s in scores)
    shares = {r.key: r.share for r in model.words.where("n > 0").collect()}
    assert sum(10 ** s for s in shares.values()) + 10 ** model.unseen == pytest.approx(1)


@pytest.mark.parametrize("held", [1_000_000, 3])
def test_katz_scores_equal_a_count_of_all_pairs(spark, monkeypatch, held):
    """Pairs seen once have their discounted share too, whether tasks hold them or a join finds them."""
    monkeypatch.setattr(katz, "HELD_ROWS", held)
    texts = ["a b a b a c", "a b b", "c a b", "d e f g", "g a e"]
    lines = [["<", *t.split(), ">"] for t in texts]
    words, pairs = Counter(w for x in lines for w in x[1:]), Counter(p for x in lines for p in zip(x, x[1:]))

    def left(counts):
        factors = katz.discounts(Counter(counts.values()))
        return {k: n * factors.get(n, 1) for k, n in counts.items()}

    word_left, pair_left = left(words), left(pairs)
    total = sum(word_left.values())
    total += max(sum(words.values()) - total, 0.5)

    def share(before, word):
        after = {w: n for (b, w), n in pair_left.items() if b == before}
        whole = max(sum(n for (b, _), n in pairs.items() if b == before), sum(after.values()) + 0.5)
        if word in after:
            return after[word] / whole
        return (1 - sum(after.values()) / whole) / (1 - sum(word_left[w] for w in after) / total) * word_left[word] / total

    asked = [*texts, "a g", "e f a", "b c d"]
    model = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = katz.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string"), model)
    wanted = [sum(math.log10(share(*p)) for p in zip(["<", *t.split()], [*t.split(), ">"])) for t in asked]
    assert [r.score for r in found.orderBy("doc_id").collect()] == pytest.approx(wanted, abs=1e-5)
