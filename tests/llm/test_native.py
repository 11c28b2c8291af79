import collections
import random
import re
import uuid
import zlib

from pyspark.sql import functions as F

from verdant.llm import leaks, shards, url_rules


def test_leaks_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [" ".join(word() for _ in range(n)) for n in (3, 5, 9, 30, 60, 200, 700)] + [None, ""]
    items.append(items[3])
    docs = [None, "", "a b c"]
    for _ in range(80):
        parts = [" ".join(word() for _ in range(rng.randint(1, 400))) for _ in range(3)]
        leak = (rng.choice(items) or "").split()
        if rng.random() < 0.5:
            leak = leak[:int(len(leak) * rng.choice([0.5, 0.7, 0.9, 1]))]
        docs.append(" ".join([parts[0], " \n".join(leak).upper(), *parts[1:]]))
    cut = lambda t: {tuple(w[i:i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    expected = {(i, j) for i, d in enumerate(docs) for j, t in enumerate(items)
                if cut(t) and len(cut(t) & cut(d)) >= 0.75 * len(cut(t))}
    assert len(expected) > 20
    left = spark.createDataFrame([(i, d, 1) for i, d in enumerate(docs)], "id long, text string, item int")
    right = spark.createDataFrame([(t, j) for j, t in enumerate(items)], "text string, id long")
    found = leaks.find_leaks(left, right)
    assert {(r["document"]["id"], r["item"]["id"]) for r in found.collect()} == expected
    assert leaks.find_leaks(left.limit(0), right).collect() == leaks.find_leaks(left, right.limit(0)).collect() == []


def test_short_items_are_reported(spark, tmp_path):
    # texts made up for this test
    docs = ["so Blue  green\nred it is", "blue green", "red", "one two three four five six", "", None, "green red blue"]
    items = ["blue green red", "red", "one two three four", "two three four five six", "", None, " "]
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in leaks.leak_report(spark, str(tmp_path)).collect()}
    assert found == dict.fromkeys([(0, 0), (0, 1), (2, 1), (6, 1), (3, 2), (3, 3)], 1.0)


def test_shards_are_even_and_numbered(spark):
    rng = random.Random(6)
    records = spark.createDataFrame([(None if i == 7 else i, rng.randint(1, 2000)) for i in range(5000)], "id long, size long")
    sizes = records.groupBy(shards.slot_of(F.col("id")).alias("virtual_slot")).agg(F.sum("size").alias("bytes"))
    first = shards.balance(sizes, 8)
    placed = shards.place(records, first, ["id"]).collect()
    load, slots = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == 5000 and max(load.values()) - min(load.values()) < 3000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_balancing_moves_few_slots(spark, tmp_path):
    sizes = spark.range(400).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).alias("bytes"))
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    first = shards.save_map(shards.balance(sizes, 8), folder, 1)
    grown = shards.save_map(shards.balance(sizes, 10, first), folder, 2)
    old = {r["virtual_slot"]: r["shard"] for r in shards.load_map(spark, folder, 1).collect()}
    new = {r["virtual_slot"]: r["shard"] for r in grown.collect()}
    assert set(collections.Counter(new.values()).values()) == {40}
    assert all(new[s] in (old[s], 8, 9) for s in old)
    assert shards.balance(sizes.limit(0), 8).collect() == []


def judge_by_hand(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.translate({i: i + 32 for i in range(65, 91)})
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark):
    rules = [*url_rules.RULES, ("block", "a.b.example.com", "/en/x"), ("allow", "net", "/es/"), (None, "com", "/q")]
    urls = [None, "", "example.com/en/", "http://Example.COM/en/1", "https://www.example.com/en/?a=/fr/", "http://xexample.com/en/a",
            "http://example.com", "http://example.com?x=/en/", "ftp://a.b.example.com/en/xyz#f", "http://net/fr/", "http://x.net/es/1",
            "http://a.net/fr", "://", "http://É.net/fr/ü", "http://com./", "http://a.com/b://c.net/fr/", "http://x.net/es/1"]
    df = spark.createDataFrame(list(enumerate(urls)), "rule int, url string").withColumn("id", F.col("rule"))
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(df, table).collect()}
    known = [r for r in rules if r[0]]
    assert got == {i: judge_by_hand(u, known) for i, u in enumerate(urls)}
    assert url_rules.judge(df.limit(0), table).collect() == []
    assert {r["verdict"] for r in url_rules.judge(df, table.limit(0)).collect()} == {"allow"}


def test_document_checksum_matches(spark, sf0001):
    rows = shards.shard_report(spark, sf0001).join(spark.read.parquet(f"{sf0001}/documents.parquet"), "doc_id").collect()
    assert all(r["text_crc32"] == zlib.crc32(r["text"].encode()) and r["size"] == len(r["text"].encode()) + 1 for r in rows)
