from eventide.cli import main

main()
