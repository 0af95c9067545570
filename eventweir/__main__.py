"""Entry point for ``python -m eventweir`` and ``spark-submit``."""

from eventweir.cli import main

if __name__ == "__main__":
    main()
