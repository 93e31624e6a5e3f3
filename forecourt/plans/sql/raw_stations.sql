SELECT {present COLUMNS(*)} FROM station_registry
