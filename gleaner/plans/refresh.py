"""Incremental upkeep of a stored listing table.

The store has two slots. Two numbered pointers name the slot that counts; the one
with the larger number holds, and the other is the next to be written. A slot holds the
table and the quarantine, each row with a signature of its manifest entry and of
the archive file it pairs with (path, length, modification time and a hash of
the content).  A refresh

1. pairs manifest and archive and computes current signatures (page bytes are
   only hashed, not parsed);
2. keeps stored rows, good and bad, whose signature is unchanged;
3. extracts only new or changed ids (the one Python parse);
4. drops ids that no longer qualify (entry gone, file gone), and moves ids whose
   page became undecodable to the quarantine;
5. writes the result to the other slot and then points the store at it.

Pages to parse are picked by a filter on their names, so page bytes stay where
they are.

The table therefore equals a full rebuild after every refresh, and a
repeated refresh changes nothing.  A stop at any time leaves the
previous or the new version in place, and no more than one older version is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.pairing import split_errors
from gleaner.plans.listing import LISTING_COLUMNS, listing_rows, present_table
from gleaner.profile import DEFAULT_PROFILE, SiteProfile
from gleaner.session import exists
from gleaner.sources.archive import file_name, latest_by_name, may_be_in

POINTERS = ("_current-0", "_current-1")
SLOTS = ("a", "b")
QUARANTINE_COLUMNS = ["id", "filename", "status", "error"]


def current_slot(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """The number of the pointer that holds, and its slot; (0, None) for a new store."""
    found = [(0, None)]
    for name in POINTERS:
        if exists(spark, f"{store}/{name}/_SUCCESS"):
            found += [(r.number, r.slot) for r in spark.read.schema("number long, slot string").json(f"{store}/{name}").collect()]
    return max(found, key=lambda pointer: pointer[0])


def signatures(manifests: DataFrame, archive: DataFrame) -> DataFrame:
    """id -> signature of its manifest entry and paired file (the content
    only enters as a hash computed where it is read)."""
    files = latest_by_name(archive.select(file_name().alias("filename"), "path", "length", "modified_at",
                                          F.xxhash64("content").alias("content_hash")))
    pairs = manifests.select("id", "filename", "url", "quick_name", "collected_at").join(files, "filename")
    sig = F.xxhash64("id", "filename", "url", "quick_name", "collected_at", "path",
                     "length", "modified_at", "content_hash")
    return pairs.select("id", sig.alias("sig"))


def refresh_listing(spark: SparkSession, manifests: DataFrame, archive: DataFrame, store: str,
                    profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Bring the listing table stored under ``store`` up to date; returns it."""
    number, slot = current_slot(spark, store)
    target = f"{store}/{SLOTS[1] if slot == SLOTS[0] else SLOTS[0]}"
    signatures(manifests, archive).write.mode("overwrite").parquet(f"{store}/signatures")
    current = spark.read.parquet(f"{store}/signatures")
    kept, todo = {}, current
    if slot is not None:
        for part in ("rows", "quarantine"):
            stored = spark.read.parquet(f"{store}/{slot}/{part}")
            kept[part] = stored.join(current, ["id", "sig"], "left_semi")
            todo = todo.join(stored.select("id", "sig"), ["id", "sig"], "left_anti")
    changed, files = manifests, archive
    if slot is not None:
        changed = manifests.join(todo.select("id"), "id", "left_semi")
        files = archive.where(may_be_in(changed.select("filename"), file_name()))
    listing_rows(changed, files, profile, extra=()).write.mode("overwrite").parquet(f"{store}/changed")
    good, bad = split_errors(spark.read.parquet(f"{store}/changed"))
    for part, fresh in (("rows", present_table(good)), ("quarantine", bad)):
        fresh = fresh.join(current, "id")
        table = kept[part].unionByName(fresh) if part in kept else fresh
        table.write.mode("overwrite").parquet(f"{target}/{part}")
    spark.createDataFrame([(number + 1, target.rsplit("/", 1)[1])], "number long, slot string").coalesce(1) \
        .write.mode("overwrite").json(f"{store}/{POINTERS[(number + 1) % 2]}")
    return read_listing(spark, store)


def _read(spark: SparkSession, store: str, part: str, columns: list[str]) -> DataFrame:
    _, slot = current_slot(spark, store)
    if slot is None:
        raise FileNotFoundError(f"no listing table stored under {store}")
    return spark.read.parquet(f"{store}/{slot}/{part}").select(*columns)


def read_listing(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, store, "rows", LISTING_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The pages that the stored table leaves out because they cannot be read."""
    return _read(spark, store, "quarantine", QUARANTINE_COLUMNS)
