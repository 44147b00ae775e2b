-- uses: clean_ridership
SELECT * FROM clean_ridership
