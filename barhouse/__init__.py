"""barhouse: a market-bar warehouse built on Spark DataFrames.

Imports candle uploads, rolls one-minute OHLCV bars up to higher timeframes,
answers chart history / quote / search / overview queries, validates backtest
sessions, simulates risk/reward positions and normalises application logs.
Every operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
