"""DuckDB reference query for the result of the job in `calls` after all input has been processed."""

from linkwake.plans.shared_sql import CLASSIFIED_CALLS

API_CALL_PAIRING = f"""
WITH {CLASSIFIED_CALLS}
SELECT coalesce(p.account_id, f.account_id) AS account_id, p.call_id AS profile_call_id, f.call_id AS friends_call_id,
    coalesce(p.verdict = 'good' AND f.verdict = 'good', false) AS ok
FROM (FROM calls WHERE kind = 'profile') AS p FULL JOIN (FROM calls WHERE kind = 'friends') AS f
    ON p.account_id = f.account_id AND epoch_us(p.called_at) - epoch_us(f.called_at) BETWEEN -1000000 AND 1000000
"""
