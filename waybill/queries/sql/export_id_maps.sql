-- uses: id_maps
SELECT * FROM id_maps
