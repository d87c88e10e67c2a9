"""DuckDB SQL for the expected debounced searches after all keystrokes have been processed."""

from shotlake.lake_sql import IS_BLANK

STREAM_SETTLED_SEARCHES = f"""
WITH burst_ends AS (
    SELECT *, row_number() OVER typing AS keystroke_no FROM page_searches
    WINDOW typing AS (PARTITION BY session_id ORDER BY typed_at, search_id)
    QUALIFY coalesce(epoch_us(lead(typed_at) OVER typing) - epoch_us(typed_at) >= 300000, true)
)
SELECT search_id, session_id, search_text,
    keystroke_no - lag(keystroke_no, 1, 0) OVER (PARTITION BY session_id ORDER BY keystroke_no) AS keystrokes,
    {IS_BLANK} AS resets_filter
FROM burst_ends
"""
