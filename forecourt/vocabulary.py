"""Reference values for the Brazilian fuel registries."""

# The 27 states by macro-region, mapping state code to normalized name.
STATES_BY_REGION = {
    "Norte": {
        "RO": "RONDONIA",
        "AC": "ACRE",
        "AM": "AMAZONAS",
        "RR": "RORAIMA",
        "PA": "PARA",
        "AP": "AMAPA",
        "TO": "TOCANTINS",
    },
    "Nordeste": {
        "MA": "MARANHAO",
        "PI": "PIAUI",
        "CE": "CEARA",
        "RN": "RIO GRANDE DO NORTE",
        "PB": "PARAIBA",
        "PE": "PERNAMBUCO",
        "AL": "ALAGOAS",
        "SE": "SERGIPE",
        "BA": "BAHIA",
    },
    "Sudeste": {
        "MG": "MINAS GERAIS",
        "ES": "ESPIRITO SANTO",
        "RJ": "RIO DE JANEIRO",
        "SP": "SAO PAULO",
    },
    "Sul": {
        "PR": "PARANA",
        "SC": "SANTA CATARINA",
        "RS": "RIO GRANDE DO SUL",
    },
    "Centro-Oeste": {
        "MS": "MATO GROSSO DO SUL",
        "MT": "MATO GROSSO",
        "GO": "GOIAS",
        "DF": "DISTRITO FEDERAL",
    },
}
REGION_OF_STATE = {
    uf: region for region, states in STATES_BY_REGION.items() for uf in states
}
STATE_OF_NAME = {
    name: uf for states in STATES_BY_REGION.values() for uf, name in states.items()
}
STATE_CODES = tuple(REGION_OF_STATE)

# Strings that spreadsheets and exports use to represent missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Normalized licence statuses under which a distributor may operate.
ACTIVE_STATUSES = ("AUTORIZADA", "AUTORIZADA POR DECISAO JUDICIAL", "HABILITADA")

# Normalized facility types that belong to the distribution business.
DISTRIBUTION_SEGMENTS = (
    "BASES DO RAMO DE COMBUSTIVEIS",
    "BASES DO RAMO DE TRR",
    "BASES DO RAMO DE AVIACAO",
    "BASES DO RAMO DE LIQUEFEITOS",
    "TERMINAL",
)

# Normalized placeholders for "not reported" and "no brand".
NOT_REPORTED = "NAO INFORMADO"
NO_BRAND = "BANDEIRA BRANCA"
UNBRANDED = (NO_BRAND, NOT_REPORTED)

# Dashboard display labels for the same two placeholders.
NOT_REPORTED_LABEL = "Não informado"
NO_BRAND_LABEL = "Bandeira Branca"
