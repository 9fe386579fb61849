"""Run one of this package's jobs over a directory of tables and write the result as Parquet."""

from ledewire.llm.cli import main

if __name__ == "__main__":
    main()
