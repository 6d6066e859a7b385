-- uses: listings
SELECT row_ord, is_ctl AS ctl, is_ma AS ma FROM listings
