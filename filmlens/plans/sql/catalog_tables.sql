SELECT * FROM financials
