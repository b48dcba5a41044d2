import sys

from airledger.cli import main

sys.exit(main())
