-- Both directions of every pair.
SELECT pair_id, protocol, run_a, unnest([run_a, run_b]) AS run_id, unnest([run_b, run_a]) AS other_run FROM run_pairs
