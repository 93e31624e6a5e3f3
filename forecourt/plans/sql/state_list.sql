-- The 27 states with folded name and region.
SELECT state[:2] AS uf, state[4:] AS name, regiao
FROM (
    SELECT regiao, unnest(string_split(members, ',')) AS state
    FROM (VALUES
        ('Norte', 'RO RONDONIA,AC ACRE,AM AMAZONAS,RR RORAIMA,PA PARA,AP AMAPA,TO TOCANTINS'),
        ('Nordeste', 'MA MARANHAO,PI PIAUI,CE CEARA,RN RIO GRANDE DO NORTE,PB PARAIBA,'
                     || 'PE PERNAMBUCO,AL ALAGOAS,SE SERGIPE,BA BAHIA'),
        ('Sudeste', 'MG MINAS GERAIS,ES ESPIRITO SANTO,RJ RIO DE JANEIRO,SP SAO PAULO'),
        ('Sul', 'PR PARANA,SC SANTA CATARINA,RS RIO GRANDE DO SUL'),
        ('Centro-Oeste', 'MS MATO GROSSO DO SUL,MT MATO GROSSO,GO GOIAS,DF DISTRITO FEDERAL')
    ) AS regions (regiao, members)
)
