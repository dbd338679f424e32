"""Writers: headed CSV (whole or one file per sample) and workbooks written on the executors."""
