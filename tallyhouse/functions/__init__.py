"""Column expressions for dates, money, source fields and report labels."""
