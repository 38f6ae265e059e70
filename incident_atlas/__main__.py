import sys

from incident_atlas.cli import main

sys.exit(main())
