SELECT {present COLUMNS(*)} FROM distributor_registry
