SELECT {present COLUMNS(* EXCLUDE arquivo)}, arquivo FROM tank_snapshots
