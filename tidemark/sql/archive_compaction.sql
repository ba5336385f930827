-- Compaction changes files, never lines.
SELECT value, dt FROM click_archive
