-- uses: refreshed
SELECT * FROM refreshed
