"""Raw objects as batches and streams: odd names, late objects, restarts."""

import hashlib
import os

from stratus.sources.object_source import ObjectStreamReader, RawObjects
from stratus.streaming.bronze import bronze_objects, land_objects, object_digests

# Made-up objects with awkward names and contents.
EARLY = {
    "bronze/weather/rome/rome_2024-01.json": '{"hourly": {}}\r\n',
    "bronze/weather/_rome/.hidden": "",
    "notes.txt": "  written by hand \n",
}
LATE = {
    "bronze/poi/são paulo/50% 'off' + \"more\".json": "{broken é 😀",
    "bronze/weather/_rome/_part": "x",
}


def put(root, objects, age=None):
    for key, body in objects.items():
        path = f"{root}/{key}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(body)
        if age:
            os.utime(path, (age, age))


def bodies(rows):
    return sorted((r.file_key, r.body) for r in rows.collect())


def test_each_object_lands_once_however_late_and_whatever_its_name(spark, scratch):
    root, dest = f"{scratch}/objects", f"{scratch}/bronze"
    assert bodies(land_objects(spark, root, dest)) == []
    put(root, EARLY)
    assert bodies(land_objects(spark, root, dest)) == sorted(EARLY.items())
    put(root, LATE, age=1_000_000_000)
    assert bodies(land_objects(spark, root, dest)) == sorted((EARLY | LATE).items())
    assert bodies(land_objects(spark, root, dest)) == sorted((EARLY | LATE).items())
    assert bodies(bronze_objects(spark, dest)) == sorted((EARLY | LATE).items())


def test_a_batch_read_gives_the_same_objects(spark, scratch):
    put(scratch, EARLY | LATE)
    spark.dataSource.register(RawObjects)
    rows = spark.read.format("raw_objects").load(scratch).collect()
    assert sorted((r.key, r.body) for r in rows) == sorted((EARLY | LATE).items())
    assert spark.read.format("raw_objects").load(f"{scratch}/none").count() == 0


def test_a_restart_plans_the_unfinished_listing_again(scratch):
    root, listings = f"{scratch}/objects", f"{scratch}/listings"
    put(root, EARLY)
    start = ObjectStreamReader(root, listings).initialOffset()
    first = ObjectStreamReader(root, listings).latestOffset()
    # Listed by a run that stopped before it read anything; more has landed since.
    put(root, LATE)
    again = ObjectStreamReader(root, listings)
    keys = lambda a, b: sorted(key for task in again.partitions(a, b) for key, _ in task.items)
    assert keys(start, first) == sorted(EARLY)
    last = again.latestOffset()
    assert keys(first, last) == sorted(LATE)
    assert again.latestOffset() == last == ObjectStreamReader(root, listings).latestOffset()


def test_digests_name_dataset_and_city(spark):
    rows = [("bronze/poi/rome/a.json", None, "é\n"), ("notes.txt", None, "")]
    got = {r.file_key: tuple(r)[1:] for r in object_digests(spark.createDataFrame(rows, "file_key string, landed_at timestamp_ntz, body string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {"bronze/poi/rome/a.json": ("poi", "rome", 2, digest("é\n")), "notes.txt": (None, None, 0, digest(""))}
