-- The rows of the enclosing statement's relation "pulled" that reach the production log.
SELECT site_id, production_time, production, time_inserted
FROM pulled JOIN $pull_cutoffs USING (site_id, time_inserted)
WHERE cutoff IS NULL OR production_time >= cutoff
