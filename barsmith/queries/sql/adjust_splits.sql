SELECT symbol, interval_code, datetime, open / factor AS open, high / factor AS high,
       low / factor AS low, close / factor AS close, volume * factor AS volume, factor
FROM factored_bars
