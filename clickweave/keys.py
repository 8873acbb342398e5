"""Composite keys that identify a client, a session and a session day."""

CLIENT_KEY = ("stream_id", "user_pseudo_id")
SESSION_KEY = (*CLIENT_KEY, "session_id")
SESSION_DAY_KEY = (*SESSION_KEY, "session_partition_date")
