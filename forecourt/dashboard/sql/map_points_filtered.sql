SELECT * FROM map_points WHERE uf = 'SP' AND distribuidor IN ('VELTRÔNIA', 'QUARAVEL')
