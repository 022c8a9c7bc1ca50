-- uses: current_part_b
SELECT * FROM current_part_b
