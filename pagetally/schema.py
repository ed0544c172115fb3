"""Declared schemas of the source tables: nine with the current state, three with its history.

These are the platform database's export layout. Readers apply them instead of
inferring, so a renamed or retyped column fails at read time rather than
producing a silently wrong report.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("user_id", _L), ("user_name", _S), ("first_name", _S), ("last_name", _S),
    ("affiliation", _S), ("created", _TS), ("is_active", _B),
)
SESSION_HISTORY = _struct(
    ("session_history_id", _L), ("user_id", _L), ("login", _TS), ("logout", _TS),
    ("useragent", _S),
)
DOC_MD = _struct(
    ("docid", _L), ("title", _S), ("uploader", _S), ("uploader_id", _L),
    ("uploaded", _TS), ("nr_of_pages", _I),
)
IMAGES = _struct(
    ("image_id", _L), ("img_key", _S), ("img_file_name", _S), ("width", _I),
    ("height", _I), ("size_bytes", _L), ("created", _TS),
)
DOC_PAGES = _struct(
    ("page_id", _L), ("docid", _L), ("pagenr", _I), ("image_id", _L), ("status", _S),
)
JOBS = _struct(
    ("job_id", _L), ("docid", _L), ("userid", _S), ("session_history_id", _L),
    ("type", _S), ("module_name", _S), ("job_impl", _S), ("state", _S),
    ("created", _TS), ("started", _TS), ("starttime", _L), ("endtime", _L),
    ("total_work", _L), ("pages", _S), ("description", _S),
)
ACTIONS = _struct(
    ("action_id", _L), ("user_id", _L), ("user_name", _S), ("type_id", _I),
    ("time", _TS), ("docid", _L), ("client", _S),
)
HTR = _struct(
    ("htr_id", _L), ("name", _S), ("provider", _S), ("user_id", _L), ("userid", _S),
    ("created", _TS), ("nr_of_words", _L), ("nr_of_lines", _L),
)
RECIPIENTS = _struct(("recipient", _S))
JOBS_HISTORY = _struct(
    ("entry_id", _L), ("job_id", _L), ("state", _S), ("endtime", _L), ("valid_from", _TS),
)
ACTIVATIONS = _struct(("user_id", _L), ("activated", _TS))
DOC_DELETIONS = _struct(
    ("docid", _L), ("uploader", _S), ("uploader_id", _L), ("uploaded", _TS), ("deleted", _TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "session_history": SESSION_HISTORY,
    "doc_md": DOC_MD,
    "images": IMAGES,
    "doc_pages": DOC_PAGES,
    "jobs": JOBS,
    "actions": ACTIONS,
    "htr": HTR,
    "recipients": RECIPIENTS,
}
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "jobs_history": JOBS_HISTORY,
    "activations": ACTIVATIONS,
    "doc_deletions": DOC_DELETIONS,
}

# Leaderboard entry types of a stored report row.
COUNT_ENTRY = T.StructType([
    T.StructField("rank", _I), T.StructField("user", _S), T.StructField("value", _L),
])
RUNTIME_ENTRY = T.StructType([
    T.StructField("rank", _I), T.StructField("user", _S),
    T.StructField("runtime_ms", _L), T.StructField("pages", _L),
])
