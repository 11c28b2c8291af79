import hashlib

from pyspark.sql import functions as F

from verdant.llm.manifest import folded, manifest, proof_hash, record_hash

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, node string, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def grown(nodes):
    """Root, and for each node the digests beside its way up."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_, place in enumerate(at):
            beside[leaf_] += nodes[place ^ 1:(place ^ 1) + 1]
        nodes, at = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [p // 2 for p in at]
    return nodes[0], beside


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = [sorted([(r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == lang]) for lang in langs]
    trees = [grown([x[2] for x in group]) for group in leaves]
    root, crown = grown([t[0] for t in trees])
    return sorted((str(i if known else None), node, subroot, root, digest("".join(own + top)))
                  for group, (subroot, beside), top in zip(leaves, trees, crown, strict=True)
                  for (known, i, node), own in zip(group, beside, strict=True))


def found(df):
    rows = df.select("record.doc_id", "leaf", "subroot", "root", proof_hash(F.col("siblings")), folded(F.col("leaf"), F.col("siblings"))).collect()
    assert all(r[5] == r[3] for r in rows)
    return sorted((str(r[0]), *r[1:5]) for r in rows)


def test_groups_of_many_sizes_match_a_plain_tree(spark):
    sizes = {"a": 1, "b": 2, "é": 255, "d": 257, None: 3, "": 600}
    rows = [(i, lang, f"{lang} ü {i}" if i % 5 else None, "n", "t") for lang, n in sizes.items() for i in range(n)]
    rows += [(7, "d", "other", "n", "t"), (None, "d", "x", "n", "t"), *[(3, "b", "same", "n", "t")] * 4]
    df = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows)
    assert found(manifest(df, FIELDS)) == want
    assert found(manifest(df.repartition(13, "text"), FIELDS)) == want


def test_change_shows_and_small_tables(spark):
    df = spark.createDataFrame([(i, "en", f"text {i}", "n", "t") for i in range(20)], SCHEMA)
    altered = record_hash(F.col("doc_id"), F.col("lang"), F.concat("text", F.lit("!")))
    rows = manifest(df.withColumn("altered", altered), FIELDS, carried=["altered"])
    assert rows.where(folded(F.col("record.altered"), F.col("siblings")) == F.col("root")).count() == 0
    one = manifest(df.limit(1), FIELDS).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["siblings"] == []
    assert manifest(df.limit(0), FIELDS).collect() == []
