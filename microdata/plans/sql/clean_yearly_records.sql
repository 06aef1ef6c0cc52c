-- uses: clean
SELECT * FROM clean
