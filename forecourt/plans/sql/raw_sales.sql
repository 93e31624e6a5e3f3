SELECT {present COLUMNS(*)} FROM station_sales
