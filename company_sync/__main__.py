"""Entry point for ``python -m company_sync`` and ``spark-submit``."""

from company_sync.cli import main

if __name__ == "__main__":
    main()
