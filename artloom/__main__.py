from artloom.cli import main

main()
