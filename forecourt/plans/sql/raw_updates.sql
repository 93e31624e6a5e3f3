SELECT {present COLUMNS(* EXCLUDE recebido_em)}, recebido_em FROM station_updates
