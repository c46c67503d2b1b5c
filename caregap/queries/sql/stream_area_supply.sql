-- uses: area_supply
SELECT * FROM area_supply
