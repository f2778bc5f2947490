"""Filter audits against applying every filter to every document in every order."""

from __future__ import annotations

import re
from itertools import permutations

from pairtrend.llm import filter_audit, storage
from tests.llm.samples import WORD, rows

SCHEMA = "doc_id long, text string, lang string, n int, mask string"


def made_up(count=150):
    data = [(doc_id, text, ["en", "de", None, ""][doc_id % 4]) for doc_id, text, *_ in rows(count)]
    data[5:8] = [(data[5][0], "PRICE $5 " * 90, "en"), (data[6][0], "Ein Wort | " * 80, "de"), (data[7][0], "A" * 9, None)]
    return data + [(3, data[1][1], "en"), (3, data[1][1], "en"), (-1, data[30][1], "de")]


def expected(data, good, toxic):
    def failing(doc_id, text):
        words = WORD.findall(text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(other < doc_id and (same or "") == text for other, same, _ in data)}

    fails = [({name for name, yes in failing(i, text or "").items() if yes}, i, lang or "") for i, text, lang in data]
    out = {}
    for part in {lang for *_, lang in fails}:
        own = [(failed, i) for failed, i, lang in fails if lang == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [(failed, i) for failed, i in left if name in failed]
                left = [(failed, i) for failed, i in left if name not in failed]
                total[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in failed for failed, _ in own) - len(removed),
                    sum(failed == {name} for failed, _ in own), sum(i in good for _, i in removed),
                    sum(i in toxic for _, i in removed)]
        for (found, order, step), values in out.items():
            if found == part:
                values.append(total[order[step - 1]])
    return {key: tuple(values) for key, values in out.items()}


def test_audit_agrees_with_every_order_whatever_arrives_first(spark, scratch_dir):
    data = made_up()
    labels = [(i, i // 3 % 2, int(i % 7 == 0)) for i, *_ in data[:90]] + [(None, 1, 1), (6, None, 1), (9, 1, None), (9, 0, 0)]
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = ({row[0] for row in labels if row[at] == 1} for at in (1, 2))
    source, work = f"{scratch_dir}/documents", f"{scratch_dir}/work"

    def land(part):
        extra = [(None, "no id", "en")] + part
        spark.createDataFrame([(*row, 1, "clash") for row in extra], SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def found():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        return {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit(stream, marked, work, buckets=8).collect()}

    # Larger ids land first, so their masks are taken back when smaller ids follow.
    data.sort(key=lambda row: -row[0])
    land(data[:60])
    land(data[60:100])
    assert found() == expected(data[:100], good, toxic)
    land(data[100:])
    result = found()
    assert result == expected(data, good, toxic) and len(result) == 600 * 3
    assert any(key[0] == "" for key in result)


def test_stored_files_are_streamed_in_a_few_batches(spark, scratch_dir):
    spark.range(100).repartition(9).write.parquet(f"{scratch_dir}/t.parquet")
    stream = storage.stream_table(spark, scratch_dir, "t", batches=4)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/p")
             .trigger(availableNow=True).start(f"{scratch_dir}/out"))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2 and spark.read.parquet(f"{scratch_dir}/out").count() == 100


def test_stored_tables_of_one_file_are_streamed(spark, sf0001):
    stream = storage.stream_table(spark, sf0001, "documents")
    labels = storage.read_table(spark, sf0001, "labels")
    found = filter_audit.audit(stream, labels, buckets=4).where("filter_order = 'ABCDE' AND step = 1")
    counts = found.groupBy().sum("kept", "removed").first()
    assert sum(counts) == storage.read_table(spark, sf0001, "documents").count()


def test_audit_of_no_documents_is_empty(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(storage.stream_table(spark, scratch_dir, "documents"), labels).count() == 0
