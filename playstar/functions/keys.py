"""The play id of the strict fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(session_id: Column | str, start_time: Column | str) -> Column:
    """Lowercase hex MD5 of the session id text followed directly by the start second.

    The start time is rendered as ``yyyy-MM-dd HH:mm:ss`` through a plain cast,
    which (unlike ``date_format``) never shifts zone-free values.  ``concat``
    keeps NULL semantics: a NULL part gives a NULL id.  The id is not unique.
    """
    sid = F.col(session_id) if isinstance(session_id, str) else session_id
    st = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(sid.cast("string"), st.cast("timestamp_ntz").cast("string")))
