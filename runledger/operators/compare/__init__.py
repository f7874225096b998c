"""Compare a candidate run (B) with its baseline (A).

Every operator takes a table of *pairs* (``pair_id``, ``protocol``, ``run_a``, ``run_b``) and processes all of them
in one pass. Rows are aggregated per run first, so a run that appears in many pairs is read only once.
"""
