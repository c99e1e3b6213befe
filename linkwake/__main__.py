from linkwake.cli import main

main()
