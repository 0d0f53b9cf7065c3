"""Find documents in staff drives. Document text is not loaded until it is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.functions.times import interval_since_epoch, stamp_time
from deskloom.operators.latest import top_n_per_key, deduplicate_by_key
from deskloom.operators.lookup import skew_aware_join
from deskloom.operators.substrings import substring_join

# The MIME type of a text document; drives also hold sheets, slides and recordings.
DOCUMENT_TYPE = "application/vnd.google-apps.document"

_DOC_NAME_KEYS = ["owner_email", "doc_name"]


def document_files(files: DataFrame) -> DataFrame:
    """Filter files to text documents, without deduplicating."""
    return files.filter(F.col("mime_type") == DOCUMENT_TYPE)


def documents(files: DataFrame) -> DataFrame:
    """Return distinct document metadata: id, owner, name and modification time."""
    return (
        document_files(files)
        .select("doc_id", *_DOC_NAME_KEYS, "modified_time")
        .distinct()
    )


def with_meeting_time(docs: DataFrame) -> DataFrame:
    """Add `meeting_time`: the timestamp in the name, or `modified_time` if missing or invalid."""
    return docs.withColumn(
        "meeting_time", F.coalesce(stamp_time("doc_name"), "modified_time")
    )


def with_text(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Add `doc_text`, which is null for a document that could not be fetched."""
    texts = deduplicate_by_key(
        document_files(files).select("doc_id", "doc_text"), "doc_id"
    )
    return docs.join(texts, "doc_id")


def with_is_new(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `is_new`, which is true if no note matches the document's owner and name."""
    note_keys = notes.selectExpr("owner_email", "source_doc AS doc_name").distinct()
    return skew_aware_join(
        docs, note_keys.withColumn("is_new", F.lit(False)), _DOC_NAME_KEYS
    ).fillna(True, "is_new")


def filter_new_documents(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the documents that have no note yet."""
    return with_is_new(docs, notes).filter("is_new").drop("is_new")


def get_latest_documents(docs: DataFrame, limit: int) -> DataFrame:
    """Return each owner's `limit` most recently modified documents, with their rank in `place`."""
    return top_n_per_key(
        docs, ["owner_email"], [F.desc("modified_time"), "doc_id"], limit, "place"
    )


def find_by_name(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the documents whose name contains each distinct `search_text`, and return the latest."""
    doc_cols = ["doc_id", "doc_name", "modified_time"]
    newest_first = F.struct(
        (-interval_since_epoch(F.col("modified_time"))).alias("age"), *doc_cols
    )
    matches = (
        substring_join(docs.select(*doc_cols), "doc_name", searches, "search_text")
        .groupBy("search_text")
        .agg(F.count("*").alias("matches"), F.min(newest_first).alias("newest"))
    )
    results = searches.join(matches, "search_text", "left").fillna(0, "matches")
    return results.select("search_text", "matches", "newest.*").drop("age")


def audit_names(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Reconcile each owner's document names with the notes: `new`, `noted`, `repeated` or `gone`."""
    note_refs = notes.selectExpr(
        "owner_email", "source_doc AS doc_name", "note_seq"
    ).dropna()
    doc_count = F.count("doc_id")
    note_count = F.count("note_seq")
    state = (
        F.when(note_count == 0, "new")
        .when(doc_count == 0, "gone")
        .when(note_count > doc_count, "repeated")
        .otherwise("noted")
    )
    docs_and_notes = docs.unionByName(note_refs, allowMissingColumns=True)
    return docs_and_notes.groupBy(*_DOC_NAME_KEYS).agg(
        doc_count.alias("doc_count"),
        note_count.alias("note_count"),
        state.alias("state"),
        F.min("note_seq").alias("first_note_seq"),
    )
