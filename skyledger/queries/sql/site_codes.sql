-- uses: home_sites
SELECT ident, name, if(iata_code = '', ident, iata_code) AS code FROM home_sites
