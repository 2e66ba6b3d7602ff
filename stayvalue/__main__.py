"""Entry point for ``python -m stayvalue`` and for ``spark-submit``."""

from stayvalue.cli import main

if __name__ == "__main__":
    main()
