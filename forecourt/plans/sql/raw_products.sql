SELECT linha, {present COLUMNS(* EXCLUDE linha)} FROM station_products
