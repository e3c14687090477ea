-- uses: group_affinity
SELECT customer_id, group_id, total_transactions FROM group_affinity
