-- uses: first_adjustments
SELECT * FROM first_adjustments
