import sys

from visitprint.cli import main

sys.exit(main())
